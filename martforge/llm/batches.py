"""Adding computed columns to a DataFrame in Arrow batches of bounded text size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text handled at once; a single longer text is handled alone.
SLICE_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices whose values in `column` hold about SLICE_BYTES each."""
    values = batch.column(column)
    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    lengths = pc.fill_null(measure(values), 0)
    if not len(lengths):
        return
    which = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
    cuts = np.flatnonzero(np.diff(which)) + 1
    edges = [0, *cuts.tolist(), len(which)]
    for begin, end in zip(edges, edges[1:]):
        yield batch.slice(begin, end - begin)


def _append(
    compute: Callable[[pa.Array], list[pa.Array]], column: str, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, column):
            kept = [(n, part.column(n)) for n in part.schema.names if n not in names]
            arrays = [a for _, a in kept] + compute(part.column(column))
            yield pa.RecordBatch.from_arrays(arrays, names=[n for n, _ in kept] + names)


def with_text_columns(
    df: DataFrame, column: str, added: StructType, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """df with the columns `added`, computed from the text, binary or array column `column`.

    `compute` takes an Arrow array of values and returns one array per added column. Columns of df with the name of an added one are replaced.
    """
    names = added.fieldNames()
    schema = StructType([f for f in df.schema.fields if f.name not in names] + added.fields)
    return df.mapInArrow(partial(_append, compute, column, names), schema)


def joined_values(values: pa.Array, which: pa.Array, edges: np.ndarray) -> tuple[bytes | pa.Buffer, np.ndarray]:
    """The bytes of values[which] in a row, and where the parts between `edges` begin and end there."""
    taken = values.take(which)
    if not len(taken):
        return b"", np.zeros(len(edges), np.int64)
    _, ends, data = taken.buffers()
    ends = np.frombuffer(ends, np.int64, len(taken) + 1, 8 * taken.offset)
    return (data or pa.py_buffer(b""))[: int(ends[-1])], ends[edges]


def consecutive_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal integers in column `key`, one run at a time."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        for begin, end in zip(edges, edges[1:]):
            if held and values[begin] != current:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            current = values[begin]
    if held:
        yield pa.Table.from_batches(held)
