"""Token ids in files that give any single token without decoding a block.

Each id is split into bytes, the lowest first. The first level holds one byte per
token; a bitmap says which tokens go on in the next level, and a directory of
counts finds a token's place there. So a token costs as many bytes as its id needs,
and reading one takes a few look-ups. Documents are rows of a Parquet dataset, in
ascending order of their id, which Spark writes and commits like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.llm.batches import text_slices, with_text_columns
from martforge.llm.word_pieces import piece_encoder

# Bytes of bitmap between two entries of the rank directory.
RANK_STEP = 64

FILE_COLUMNS = (
    "shard int, start_in_shard long, n_tokens long, "
    "levels array<struct<chunks: binary, goes_on: binary, ranks: binary>>"
)


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids below 2**32."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more)
        counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_STEP)) if len(bits) else bits
        ranks = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))[:-1] if len(bits) else counts
        levels.append(
            {
                "chunks": rest.astype(np.uint8).tobytes(),
                "goes_on": bits.tobytes() if more.any() else b"",
                "ranks": ranks.astype("<u4").tobytes() if more.any() else b"",
            }
        )
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            break
    return levels


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at one position; only the bytes on its path are read."""
    token, shift = 0, 0
    for level in levels:
        token |= level["chunks"][position] << shift
        shift += 8
        byte, bit = divmod(position, 8)
        if not level["goes_on"] or not level["goes_on"][byte] >> (7 - bit) & 1:
            break
        entry = byte // RANK_STEP
        before = int.from_bytes(level["ranks"][4 * entry : 4 * entry + 4], "little")
        before += int.from_bytes(level["goes_on"][entry * RANK_STEP : byte], "big").bit_count()
        position = before + (level["goes_on"][byte] >> (8 - bit)).bit_count()
    return token


def from_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a document."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        above, ids = ids, np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if level["goes_on"]:
            more = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(ids)).astype(bool)
            ids[more] |= above << np.uint32(8)
    return ids


def _file_rows(
    tokenizer_json: str, end_id: int, key: str, text: str, levels: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, start = piece_encoder(tokenizer_json), 0
    for batch in batches:
        for part in text_slices(batch, text):
            ids = [np.append(i, np.uint32(end_id)) for i in encoder.encode_texts(part.column(text))]
            counts = np.array([len(i) for i in ids], np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            columns = [part.column(key), part.column("shard"), pa.array(starts), pa.array(counts)]
            columns.append(pa.array([to_levels(i) for i in ids], levels))
            yield pa.RecordBatch.from_arrays(columns, names=[key, "shard", "start_in_shard", "n_tokens", "levels"])


def write_token_files(
    df: DataFrame, tokenizer_json: str, path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, end it with end_id, and write the ids under a new path.

    Documents are stored in ascending order of `key`, NULL first; equal keys are
    ordered by their text. NULL and empty texts hold only the end id.
    """
    one = StructType.fromDDL(FILE_COLUMNS)
    level = pa.struct([(n, pa.binary()) for n in one["levels"].dataType.elementType.fieldNames()])
    ordered = (
        df.select(key, text)
        .repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
        .sortWithinPartitions(key, F.xxhash64(text))
        .withColumn("shard", F.spark_partition_id())
    )
    rows = ordered.mapInArrow(
        partial(_file_rows, tokenizer_json, end_id, key, text, pa.list_(level)),
        StructType([df.schema[key], *one.fields]),
    )
    rows.write.parquet(path)


def _decode(rows: pa.Array) -> list[pa.Array]:
    return [pa.array([from_levels(levels).astype("<u4").tobytes() for levels in rows.to_pylist()], pa.binary())]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its key, start, n_tokens and `ids`.

    start is the number of ids of all documents before it; ids are little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    # One row per shard, of which there are as many as partitions were written.
    sums = stored.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start"))
    ids = with_text_columns(stored, "levels", StructType.fromDDL("ids binary"), _decode)
    return (
        ids.join(F.broadcast(starts), "shard")
        .withColumn("start", F.col("shard_start") + F.col("start_in_shard"))
        .drop("shard", "shard_start", "start_in_shard", "levels")
    )
