"""Clusters of vectors around integer centroids, computed by Spark's own expressions.

Components are turned into integers, so distances and centroids are exact and do not
depend on the order in which Spark adds them up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.stored import stored

# Integers per unit of a component.
SCALE = 64
# A component beyond this many units could make a squared distance exceed 64 bits.
LARGEST = 1 << 20


@dataclass(frozen=True)
class Clusters:
    """assigned: one row per vector (id, cluster, distance); the rest has one entry per cluster."""

    assigned: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def integer_vectors(df: DataFrame, key: str, vector: str, dimensions: int) -> DataFrame:
    """(id, x): the usable vectors with components floor(64 * component).

    Left out are vectors that are NULL, have another number of components, or hold one
    that is NULL, not finite or beyond LARGEST.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    return (
        df.select(F.col(key).alias("id"), F.col(vector).alias(vector))
        .where((F.size(vector) == dimensions) & usable)
        .select("id", whole.alias("x"))
    )


def _literal(values: list[int]) -> Column:
    # One expression from text: F.lit() would ask the JVM for each number.
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def assign(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Adds `nearest`: the squared distance to the nearest centroid and its number (ties: the smaller)."""

    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("x", _literal(centroid), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    choices = [F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]
    return vectors.withColumn("nearest", F.array_min(F.array(*choices)))


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after one round; a cluster without vectors keeps its own."""
    sums = [F.expr(f"sum(x[{i}])") for i in range(len(centroids[0]))]
    nearest = assign(vectors, centroids).select("nearest.cluster", "x")
    moved = list(centroids)
    # One row per cluster, however many vectors there are.
    for cluster, n, *totals in nearest.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [total // n for total in totals]
    return moved


def cluster_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
    clusters: int = 16, rounds: int = 3, seed: int = 1,
) -> Clusters:
    """Lloyd's algorithm with a fixed number of rounds on vectors of one length.

    The first centroids are the vectors whose "seed:key" has the smallest SHA-256 digests
    (without a key: last; equal keys: by their components). With fewer vectors than
    clusters there are as many clusters as vectors. Unusable vectors get no row (see
    integer_vectors); equal rows each get their own.
    """
    vectors = stored(integer_vectors(df, key, vector, dimensions), "integer-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("digest")
    # Stored first, so that the driver gets `clusters` rows in all and not from each partition.
    first = stored(vectors.select(digest, "x").orderBy(F.asc_nulls_last("digest"), "x").limit(clusters), "first-centroids")
    centroids = [list(row["x"]) for row in first.orderBy(F.asc_nulls_last("digest"), "x").collect()]
    if not centroids:
        return Clusters(vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [], [])
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    nearest = assign(vectors, centroids).select("id", "nearest.cluster", "nearest.distance")
    assigned = stored(nearest, "assigned-vectors")
    inertia = [0] * len(centroids)
    for cluster, total in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect():
        inertia[cluster] = int(total)
    return Clusters(assigned, centroids, inertia)
