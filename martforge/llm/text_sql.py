"""Column expressions over texts, evaluated inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a word: all but the ASCII space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value evaluated once however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def lines(text: Column) -> Column:
    """The parts of a text between line ends; an empty array for NULL."""
    return F.coalesce(F.split(text, "\n", -1), F.array().cast("array<string>"))


def text_key(text: Column) -> Column:
    """128-bit fingerprint of a text: equal texts agree, different ones practically never do."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at the positions in `removed` (ascending, from 0)."""

    def rest(all_lines: Column) -> Column:
        ends = F.array_append(removed, F.size(all_lines))
        kept = let(
            ends,
            lambda e: F.transform(
                e,
                lambda end, i: let(
                    F.coalesce(F.get(e, i - 1), F.lit(-1)), lambda before: F.slice(all_lines, before + 2, end - before - 1)
                ),
            ),
        )
        return F.array_join(F.flatten(kept), "\n")

    return F.when(F.size(removed) > 0, let(lines(text), rest)).otherwise(text)
