"""Generated calendar dimension.

The calendar is a date spine built from spark.range: its size is set by the
`years` argument (at most 366 rows per year), never by the data, so it is safe
to broadcast into joins.
"""

from __future__ import annotations

import calendar as _pycal
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import (
    date_key,
    day_name,
    last_of_year,
    month_name,
    quarter_label,
    sunday_week_of_year,
)

DEFAULT_START = dt.date(2011, 1, 1)
DEFAULT_YEARS = 7

CALENDAR_COLUMNS = [
    "date_key", "date", "day_of_month", "day_name", "week_of_year", "iso_week", "day_of_week",
    "month", "month_name", "month_abbrev", "quarter", "qtr", "year", "first_of_month",
    "last_of_year", "day_of_year",
]


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def calendar_end(start: dt.date | str, years: int) -> dt.date:
    """Last day of a calendar that starts at `start` and runs `years` years.

    Adding years clamps 29 February to 28 February, then one day is taken off.
    """
    if years < 1:
        raise ValueError(f"calendar length must be at least one year, got {years}")
    start = _as_date(start)
    year = start.year + years
    day = min(start.day, _pycal.monthrange(year, start.month)[1])
    return dt.date(year, start.month, day) - dt.timedelta(days=1)


def date_spine(spark: SparkSession, start: dt.date | str, years: int) -> DataFrame:
    """One row per day, column `date`, from start through calendar_end(start, years)."""
    start = _as_date(start)
    n_days = (calendar_end(start, years) - start).days + 1
    return spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )


def dim_calendar(
    spark: SparkSession, start: dt.date | str = DEFAULT_START, years: int = DEFAULT_YEARS
) -> DataFrame:
    """Calendar dimension, one row per day with its key, names and period numbers."""
    d = F.col("date")
    return date_spine(spark, start, years).select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.dayofmonth(d).alias("day_of_month"),
        day_name(d).alias("day_name"),
        sunday_week_of_year(d).alias("week_of_year"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofweek(d).alias("day_of_week"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.substring(month_name(d), 1, 3).alias("month_abbrev"),
        F.quarter(d).alias("quarter"),
        quarter_label(d).alias("qtr"),
        F.year(d).alias("year"),
        F.trunc(d, "month").alias("first_of_month"),
        last_of_year(d).alias("last_of_year"),
        F.dayofyear(d).alias("day_of_year"),
    )
