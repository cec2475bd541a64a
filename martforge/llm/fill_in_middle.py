"""Texts rearranged for learning to fill in a missing middle, and put back together.

A text is cut between lines into prefix, middle and suffix. The cuts are given as line
numbers and found in a skip list over the lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from martforge.llm.batches import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE = re.compile(r"[^\n]*\n|[^\n]+")
# Nodes of a lane that one node of the lane above spans.
FANOUT = 16


class LineSkipList:
    """The lines of a text under express lanes whose nodes carry how much they span.

    Each node holds two widths: its lines and its code points. A search walks along the
    topmost lane while the wanted line lies beyond the node, then goes down one lane, so
    it passes at most FANOUT nodes in each.
    """

    def __init__(self, text: str):
        lane = [(1, len(line)) for line in LINE.findall(text)]
        self.lanes = [lane]
        self.lines = len(lane)
        while len(lane) > FANOUT:
            spans = (lane[i : i + FANOUT] for i in range(0, len(lane), FANOUT))
            lane = [(sum(lines for lines, _ in span), sum(points for _, points in span)) for span in spans]
            self.lanes.append(lane)

    def offset(self, rank: int) -> int:
        """Code points in the first `rank` lines."""
        node = lines = points = 0
        for lane in reversed(self.lanes):
            node *= FANOUT
            while node < len(lane) and lines + lane[node][0] <= rank:
                lines += lane[node][0]
                points += lane[node][1]
                node += 1
        return points


def rearrange(text: str, form: str, prefix_end: int, middle_end: int) -> str:
    """The text with its parts marked and ordered as `form` says: psm, spm or plain (unchanged)."""
    prefix, middle, suffix = text[:prefix_end], text[prefix_end:middle_end], text[middle_end:]
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    if form == "spm":
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return text


def restore(output: str, form: str) -> str:
    """The text that rearrange() was given. No part holds a marker, so its first occurrence is the marker."""
    if form == "plain":
        return output
    second = SUFFIX if form == "psm" else PREFIX
    first_part, rest = output[len(PREFIX) :].split(second, 1)
    second_part, middle = rest.split(MIDDLE, 1)
    prefix, suffix = (first_part, second_part) if form == "psm" else (second_part, first_part)
    return prefix + middle + suffix


ADDED = {"n_lines": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}


def _transform(text: str | None, draws: list[int], rate: int, spm_rate: int) -> tuple:
    text = text or ""
    lines = LineSkipList(text)
    if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= rate:
        return lines.lines, "plain", None, None, text
    form = "spm" if draws[3] % 100 < spm_rate else "psm"
    begin, end = (lines.offset(rank) for rank in sorted(draw % (lines.lines + 1) for draw in draws[:2]))
    return lines.lines, form, begin, end - begin, rearrange(text, form, begin, end)


def _append(rate: int, spm_rate: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            pairs = zip(part.column("text").to_pylist(), part.column("draws").to_pylist())
            rows = list(zip(*(_transform(text, draws, rate, spm_rate) for text, draws in pairs)))
            added = [pa.array(values, kind) for values, kind in zip(rows, ADDED.values())]
            yield pa.RecordBatch.from_arrays([part.column("id"), *added], names=["id", *ADDED])


def draws(key: Column, seed: int) -> Column:
    """Four numbers from 0 to 2**32 - 1 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    parts = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    return F.array(*parts)


def fill_in_middle(
    df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100, spm_rate: int = 50
) -> DataFrame:
    """One row per row of df: key, n_lines, form, prefix_chars, middle_chars, output.

    `rate` percent of the texts are rearranged, `spm_rate` percent of these with the suffix
    first (form spm, else psm). Empty texts and those that hold a marker stay as they are
    (form plain, widths NULL); NULL is an empty text. The choice and the cuts depend on
    seed and key only, so reruns agree; rows with equal keys are cut at the same draws.
    """
    named = df.select(F.col(key).alias("id"), F.col(text).alias("text"), draws(F.col(key), seed).alias("draws"))
    schema = StructType([named.schema["id"], *(StructField(name, from_arrow_type(kind)) for name, kind in ADDED.items())])
    return named.mapInArrow(lambda batches: _append(rate, spm_rate, batches), schema).withColumnRenamed("id", key)


def _restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    return pa.array([restore(output, form) for output, form in zip(outputs.to_pylist(), forms.to_pylist())], pa.string())


def restore_texts(df: DataFrame) -> DataFrame:
    """df from fill_in_middle() with `restored`, the exact texts rebuilt from output and form."""

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output"):
                restored = _restored(part.column("output"), part.column("form"))
                yield pa.RecordBatch.from_arrays([*part.columns, restored], names=[*part.schema.names, "restored"])

    return df.mapInArrow(append, StructType([*df.schema.fields, StructField("restored", StringType())]))
