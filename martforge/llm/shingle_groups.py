"""Documents whose sets of word shingles are alike, found through groups of documents.

Documents with the same smallest shingle hash form a group, so near copies are mostly
together. A matrix holds, for each shingle, the groups that have it among their rarest
ones. A document's overlap with a group's union bounds its overlap with every member,
and only groups that reach the needed overlap are opened and compared with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.llm.batches import consecutive_groups, text_slices, with_text_columns
from martforge.llm.components import connected_components, local_labels
from martforge.llm.stored import stored

# Ranges of the shingle hash whose frequency is counted; shingles in rare ranges come first.
FREQUENCY_BITS = 16
# One more shingle must be shared for each so many of a document's.
SHARED_STEP = 20
BLOCK_DOCUMENTS = 1_024
MATRIX_COLUMNS = 8_192
# Rows of the matrix that a task combines at once.
COMBINED_ROWS = 1 << 21

_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class ShingleHasher:
    """64-bit hashes of the shingles of a text, as differences of one running sum over its bytes."""

    def __init__(self, width: int):
        self.width = width
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self.up = _powers(_FACTOR, size)
        self.down = _powers(pow(_FACTOR, -1, 2**64), size)

    def hashes(self, text: str | None) -> np.ndarray:
        """One hash per shingle, in order; words are lower-cased from A to Z only."""
        words = text.encode().lower().split() if text else []
        if not words:
            return np.empty(0, np.uint64)
        codes = np.frombuffer(b" ".join(words), np.uint8)
        if len(codes) >= len(self.up):
            self._grow(2 * len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTES[codes] * self.up[: len(codes)], out=sums[1:])
        spaces = np.flatnonzero(codes == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(codes))
        n = max(len(words) - self.width + 1, 1)
        starts, ends = starts[:n], ends[len(words) - n :]
        mixed = (sums[ends] - sums[starts]) * self.down[starts]
        for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return mixed ^ (mixed >> np.uint64(33))


def _count_ranges(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, counts = ShingleHasher(width), np.zeros(1 << FREQUENCY_BITS, np.int64)
    for batch in batches:
        for part in text_slices(batch, batch.schema.names[0]):
            hashes = [hasher.hashes(text) for text in part.column(0).to_pylist()]
            ranges = (np.concatenate(hashes) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
            counts += np.bincount(ranges, minlength=len(counts))
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["range", "n"])


def frequency_classes(df: DataFrame, text: str, width: int) -> np.ndarray:
    """For each range of the shingle hash, how frequent its shingles are, from 0 to 255."""
    counted = df.select(text).mapInArrow(partial(_count_ranges, width), "range long, n long")
    # At most 2**FREQUENCY_BITS rows, however large df is.
    rows = counted.groupBy("range").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 << FREQUENCY_BITS)
    for row in rows:
        counts[row["range"]] = row["n"]
    return np.minimum(4 * np.log2(counts + 1), 255).astype(np.uint8)


def _needed(percent: int, n: int) -> int:
    """Shingles that a set of n must share with another one to be alike."""
    return -(-percent * n // 100)


def _signatures(width: int, percent: int, classes: np.ndarray, texts: pa.Array) -> list[pa.Array]:
    hasher, rows = ShingleHasher(width), []
    for text in texts.to_pylist():
        found = np.unique(hasher.hashes(text))
        n = len(found)
        if not n:
            rows.append((0, None, None, None))
            continue
        frequency = classes[(found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)].astype(np.uint64)
        order = np.argsort((frequency << np.uint64(56)) | (found >> np.uint64(8)), kind="stable")
        rarest = found[order[: n - _needed(percent, n) + 1 + n // SHARED_STEP]]
        key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
        rows.append((n, key, int(found[0].view(np.int64)), rarest.view(np.int64)))
    types = pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64())
    return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]


def _sets(width: int, texts: pa.Array) -> list[pa.Array]:
    hasher = ShingleHasher(width)
    return [pa.array([np.unique(hasher.hashes(text)).tobytes() for text in texts.to_pylist()], pa.binary())]


def shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, as products of blocks of the matrix of sets and elements."""
    elements, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times[column] > 1
    owner, column = owner[common], place[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for begin in range(0, int(place[-1]) + 1, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, (begin, begin + MATRIX_COLUMNS))
        block = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        block[owner[a:b], column[a:b] - begin] = 1
        shared += block @ block.T
    return shared


def _compare(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in consecutive_groups(batches, "task"):
        ids = rows["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shared = shared_sizes(sets)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        labels = local_labels(linked, ids)
        moved = labels != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(labels[moved])], names=["a", "b"])


def _combined(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    group, shingle, n = (np.concatenate(values) for values in zip(*parts))
    order = np.lexsort((shingle, group))
    group, shingle, n = group[order], shingle[order], n[order]
    fresh = np.append(True, (group[1:] != group[:-1]) | (shingle[1:] != shingle[:-1]))
    first = np.flatnonzero(fresh)
    columns = shingle[first], group[first], np.minimum.reduceat(n, first), np.maximum.reduceat(n, first)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "group", "low", "high"])


def _token_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the matrix, each group's equal ones in a task combined before they are shuffled."""
    parts, rows = [], 0
    for batch in batches:
        rarest = batch.column("rarest")
        times = pc.list_value_length(rarest).to_numpy(zero_copy_only=False)
        group, n = (np.repeat(batch.column(c).to_numpy(zero_copy_only=False), times) for c in ("group", "n"))
        if len(group):
            parts.append((group, rarest.flatten().to_numpy(zero_copy_only=False), n))
            rows += len(group)
        if rows >= COMBINED_ROWS:
            yield _combined(parts)
            parts, rows = [], 0
    if parts:
        yield _combined(parts)


def qualifying_groups(signed: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups that may hold documents alike: (group, other_group).

    signed: n, group, rarest (its rarest shingles). The members of a group query together,
    so a large group of near copies meets another one once per shingle. The matrix moves
    once, by shingle.
    """
    rows = signed.select("group", "n", "rarest").mapInArrow(_token_groups, "shingle long, group long, low long, high long")
    matrix = rows.repartition("shingle").groupBy("shingle", "group").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    others = matrix.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("group", "low", "high")])
    met = matrix.join(others, "shingle").where(
        (F.col("group") < F.col("other_group"))
        & (100 * F.col("other_high") >= percent * F.col("low"))
        & (100 * F.col("high") >= percent * F.col("other_low"))
    )
    # A set that is alike has at least `least` elements, and so shares this many of the rarest.
    least = F.ceil(percent * F.greatest(F.min("low"), F.min("other_low")) / 100)
    return (
        met.groupBy("group", "other_group")
        .agg(F.count(F.lit(1)).alias("shared"), least.alias("least"))
        .where(F.col("shared") >= 1 + F.floor(F.col("least") / SHARED_STEP))
        .select("group", "other_group")
    )


def _visits(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Which other groups each document must be compared with: (id, group).

    Of two groups, the members of the smaller one visit the larger one.
    """
    sizes = sets.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    sized = pairs.join(sizes, "group").join(sizes.toDF("other_group", "other_size"), "other_group")
    swap = F.struct("size", "group") > F.struct("other_size", "other_group")
    directed = sized.select(
        F.when(swap, F.col("other_group")).otherwise(F.col("group")).alias("group"),
        F.when(swap, F.col("group")).otherwise(F.col("other_group")).alias("visited"),
    )
    return sets.select("id", "group").join(directed, "group").select("id", F.col("visited").alias("group"))


def link_documents(
    df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of df: key, n_shingles and component_id.

    Two documents link when their sets of `width`-word shingles have a Jaccard similarity
    of at least percent / 100; component_id is the smallest key reachable by links. A
    text with fewer words is one shingle; one without words, or NULL, links with nothing.
    Documents with equal sets are compared once.
    """
    documents = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    classes = frequency_classes(documents, "text", width)
    added = StructType.fromDDL("n long, set_key binary, group long, rarest array<bigint>")
    signed = with_text_columns(documents, "text", added, partial(_signatures, width, percent, classes)).drop("text")
    signed = stored(signed, "shingle-signatures")
    usable = signed.where("n > 0 AND id IS NOT NULL")
    sets = usable.groupBy("set_key").agg(F.min("id").alias("id"), F.first("group").alias("group"))
    sets = stored(sets, "shingle-sets")

    visits = _visits(sets, qualifying_groups(usable, percent))
    opened = stored(sets.select("id", "group").unionByName(visits), "opened-groups")
    sizes = opened.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = opened.join(sizes, "group").withColumn("blocks", F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("group", F.least(block, other), F.greatest(block, other)),
    )
    tasks = blocks.select("id", others.alias("tasks")).groupBy("id").agg(F.flatten(F.collect_list("tasks")).alias("tasks"))
    shingles = with_text_columns(
        documents.join(tasks, "id"), "text", StructType.fromDDL("shingles binary"), partial(_sets, width)
    ).drop("text")
    edges = (
        shingles.withColumn("task", F.explode("tasks"))
        .drop("tasks")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(partial(_compare, percent), "a long, b long")
    )
    components = connected_components(edges)
    found = sets.join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return signed.join(found, "set_key", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
