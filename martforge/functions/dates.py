"""Calendar column expressions.

Every function maps Column -> Column and stays inside Spark's code generation,
so they can be used in any select, filter or aggregate over large tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer key yyyymmdd of a date or timestamp."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def sunday_week_of_year(d: Column) -> Column:
    """Week number where weeks start on Sunday and week 1 holds 1 January.

    Runs from 1 to 54 (a leap year starting on Saturday reaches 54).
    """
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def iso_week_year(d: Column) -> Column:
    """Year of the ISO week: the year of that week's Thursday."""
    # dayofweek: Sunday 1 .. Saturday 7; ISO weekday: Monday 1 .. Sunday 7.
    iso_weekday = ((F.dayofweek(d) + 5) % 7) + 1
    return F.year(F.date_add(d, (4 - iso_weekday).cast("int"))).cast("int")


def quarter_label(d: Column) -> Column:
    """'Q1' to 'Q4'; 'Err' only when the date is NULL."""
    return F.coalesce(F.concat(F.lit("Q"), F.quarter(d).cast("string")), F.lit("Err"))


def day_name(d: Column) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(d, "MMMM")


def last_of_year(d: Column) -> Column:
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from start to end (midnights crossed); NULL if either is NULL.

    Both sides are reduced to their date first, so 23:59 to 00:01 the next day is 1.
    """
    return F.datediff(F.to_date(end), F.to_date(start)).cast("int")


def is_midnight(ts: Column) -> Column:
    """True when a timestamp has no time of day."""
    return ts == F.to_date(ts).cast("timestamp_ntz")
