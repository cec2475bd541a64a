"""Text and code-decoding column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_strict(first: Column, last: Column) -> Column:
    """first + ' ' + last; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def concat_skip_nulls(first: Column, last: Column) -> Column:
    """Non-NULL parts joined by one space; empty string when both are NULL."""
    return F.concat_ws(" ", first, last)


def decode_code(code: Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Searched CASE over exact code comparisons; unmatched codes give default.

    Comparison is exact: case and surrounding spaces are significant.
    """
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def tidy_code(code: Column) -> Column:
    """Code with leading and trailing white space (spaces, tabs, line breaks)
    removed, upper-cased."""
    return F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))
