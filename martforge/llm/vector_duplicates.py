"""Near-duplicate vectors: every pair that can be alike is compared, and only once.

A spherical k-means tells which vectors cannot be alike: each has the cell of its nearest
centroid as its home, and a bound on the angle rules out cells that hold no partner for
it. The other cells are visited. Cells are packed into blocks of bounded size, or split
into several, so that a cell of any size is spread over tasks. Of the links, tasks return
counts and one connecting edge per vector, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from martforge.llm.batches import consecutive_groups, with_text_columns
from martforge.llm.components import connected_components
from martforge.llm.stored import stored

LEAST_COSINE = 0.9
# Vectors that the centroids are fitted on, chosen by hash; all vectors are then assigned.
FIT_VECTORS = 20_000
# Vectors for each centroid; beyond MOST_CELLS, cells grow.
CELL_VECTORS = 1_000
MOST_CELLS = 1_024
ROUNDS = 10
# Vectors that are compared with as many others in one task, and their bytes at most. A
# vector is copied once for each block that it visits, so small blocks mean many copies.
BLOCK_VECTORS = 16_384
BLOCK_BYTES = 1 << 26
# Vectors that are multiplied with a block at once.
STRIPE_VECTORS = 256
# Far above the rounding errors of a product of unit vectors.
MARGIN = 1e-7


def _units(vectors: pa.Array) -> list[pa.Array]:
    """Unit vectors as doubles; NULL for those without a direction."""
    units = []
    for vector in vectors.to_pylist():
        values = np.array([] if vector is None else vector, np.float64)  # a NULL component becomes NaN
        length = np.linalg.norm(values)
        units.append((values / length).tobytes() if length > 0 and np.isfinite(length) else None)
    return [pa.array(units, pa.binary())]


def fit_centroids(sample: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: unit centroids of the sample's unit vectors."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:cells]]
    for _ in range(ROUNDS):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centroids)
    return centroids


def pack_cells(sizes: np.ndarray, most: int) -> np.ndarray:
    """First and last block of each cell: small cells share a block, large ones have several."""
    blocks, block, held = [], 0, 0
    for size in sizes:
        if held and held + size > most:
            block, held = block + 1, 0
        last = block + max(math.ceil(size / most) - 1, 0)
        blocks.append((block, last))
        block, held = last, held + size if last == block else most
    return np.array(blocks)


def _visited_blocks(centroids: np.ndarray, packed: np.ndarray, least: float, units: pa.Array) -> list[pa.Array]:
    """For each vector its own block, then the lower ones that can hold a vector like it.

    A vector u at home in cell c lies on c's side of the plane between c and any other
    centroid h. A vector v at home in h is then like u only if it is no farther from that
    plane than the sine of the largest angle allowed: (v.h - v.c) / |h - c| <= sine.
    """
    values = units.to_pylist()
    near = np.frombuffer(b"".join(values)).reshape(len(values), -1) @ centroids.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids[home] @ centroids.T, 0))
    sine = math.sqrt(max(1 - max(least, 0) ** 2, 0))
    cells = near.max(axis=1, keepdims=True) - near <= sine * apart + MARGIN
    number = np.arange(packed.max() + 1)
    within = (packed[:, :1] <= number) & (number <= packed[:, 1:])
    blocks = cells.astype(np.float32) @ within.astype(np.float32) > 0
    first, last = packed[home].T
    own = first + np.array([crc32(value) for value in values]) % (last - first + 1)
    return [pa.array([[o, *np.flatnonzero(row[:o])] for o, row in zip(own, blocks)], pa.list_(pa.int32()))]


def _compare(least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the vectors whose turn it is with the residents of the task's block.

    A resident has its turn in one task of its block and counts its own links there; a
    visitor's links count for both sides.
    """
    for rows in consecutive_groups(batches, "task"):
        ids, copies, resident, turn = (rows[c].to_numpy() for c in ("id", "copies", "resident", "turn"))
        vectors = np.frombuffer(b"".join(rows["unit"].to_pylist())).reshape(len(ids), -1)
        residents, place = np.flatnonzero(resident), np.cumsum(resident) - 1
        block = vectors[residents].T
        links, labels = np.zeros(len(ids), np.int64), ids.copy()
        turns = np.flatnonzero(turn)
        for begin in range(0, len(turns), STRIPE_VECTORS):
            stripe = turns[begin : begin + STRIPE_VECTORS]
            linked = vectors[stripe] @ block >= least
            own = np.flatnonzero(resident[stripe])
            linked[own, place[stripe[own]]] = False
            for i in np.flatnonzero(linked.any(axis=1)):
                one, others = stripe[i], residents[linked[i]]
                links[one] += copies[others].sum()
                if not resident[one]:
                    links[others] += copies[one]
                met = np.append(labels[others], labels[one])
                lowest = met.min()
                for label in np.unique(met[met != lowest]):
                    labels[labels == label] = lowest
        found = (links > 0) | (labels != ids)
        columns = [pa.array(x[found]) for x in (ids, links, labels)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "links", "label"])


def link_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", least_cosine: float = LEAST_COSINE
) -> DataFrame:
    """One row per row of df: key, n_links, component_id and kept.

    n_links counts the other vectors with at least that cosine, component_id is the
    smallest key reachable by links, and one vector of each component is kept. A vector
    that is NULL, zero or has NULL or non-finite components links with nothing, and so
    does one of another length. Equal vectors are compared once and count as often as
    they occur.
    """
    units = with_text_columns(
        df.select(F.col(key).alias("id"), F.col(vector).alias("vector")),
        "vector",
        StructType([StructField("unit", BinaryType())]),
        _units,
    ).drop("vector")
    fingerprint = F.struct(F.xxhash64("unit").alias("a"), F.xxhash64(F.lit(1), "unit").alias("b"))
    units = stored(units.withColumn("vector_key", F.when(F.col("unit").isNotNull(), fingerprint)), "unit-vectors")
    distinct = (
        units.where("unit IS NOT NULL AND id IS NOT NULL")
        .groupBy("vector_key")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"))
    )
    length = distinct.groupBy(F.length("unit").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = units.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if length is None:
        return alone.withColumn("kept", F.lit(True))
    usual = distinct.where(F.length("unit") == length["n"])
    sample = usual.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).select("unit").collect()
    sample = np.frombuffer(b"".join(row["unit"] for row in sample)).reshape(len(sample), -1)
    n_cells = min(max(length["count"] // CELL_VECTORS, 1), MOST_CELLS, len(sample))
    centroids = fit_centroids(sample, n_cells)
    most = max(min(BLOCK_VECTORS, BLOCK_BYTES // length["n"]), 1)
    # The sample tells how large the cells are about; that only balances the tasks.
    sizes = np.bincount((sample @ centroids.T).argmax(axis=1), minlength=n_cells) * (length["count"] / len(sample))
    find = partial(_visited_blocks, centroids, pack_cells(sizes, most), least_cosine)
    placed = with_text_columns(usual.drop("vector_key"), "unit", StructType.fromDDL("blocks array<int>"), find)
    placed = stored(placed, "vector-blocks")

    visits = placed.select("id", "copies", "unit", F.get("blocks", F.lit(0)).alias("home"), F.explode("blocks").alias("block"))
    # One row per block.
    parts = visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts"))
    dealt = visits.join(F.broadcast(parts), "block").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    resident = F.col("home") == F.col("block")
    every = F.when(resident, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))
    tasks = dealt.withColumn("part", F.explode(every)).select(
        F.xxhash64("block", "part").alias("task"),
        "id",
        "copies",
        "unit",
        resident.alias("resident"),
        (F.col("part") == F.col("own")).alias("turn"),
    )
    compared = (
        tasks.repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(partial(_compare, least_cosine), "id long, links long, label long")
    )
    found = stored(compared, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    classes = (
        distinct.select("vector_key", "id", "copies")
        .join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            "vector_key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        units.join(classes, "vector_key", "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )
