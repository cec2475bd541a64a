"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.stored import stored


def _order(seed: int, node: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), node).alias("hash"), node.alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """For each id in edges (a, b): the smallest id that can be reached, as `component`.

    In every round each node joins the neighbour that comes first in a random order,
    and the edges between joined nodes remain. That leaves a fraction of the nodes, so
    the number of rounds grows with the logarithm of the graph's size. No step gathers
    the neighbours of a node in one place.
    """
    rounds: list[DataFrame] = []
    left = stored(edges.select("a", "b").where("a != b").distinct(), "component-edges")
    first = left
    while not left.isEmpty():
        order = partial(_order, len(rounds))
        both = left.union(left.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("best"))
        joined = F.when(F.col("best") < order(F.col("a")), F.col("best.id")).otherwise(F.col("a"))
        parents = stored(nearest.select(F.col("a").alias("id"), joined.alias("parent")), "component-parents")
        rounds.append(parents)
        one, two = parents.toDF("a", "new_a"), parents.toDF("b", "new_b")
        moved = left.join(one, "a").join(two, "b").where("new_a != new_b")
        left = stored(moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "component-edges")
    if not rounds:
        return first.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = rounds.pop().toDF("id", "root")
    for parents in reversed(rounds):
        above = roots.select(F.col("id").alias("parent"), "root")
        roots = parents.join(above, "parent", "left").select("id", F.coalesce("root", "parent").alias("root"))
    roots = stored(roots, "component-roots")
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")


def local_labels(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each node of a small graph, the smallest id that it reaches; linked is symmetric."""
    labels = ids.copy()
    while True:
        lower = np.minimum(labels, np.where(linked, labels, np.iinfo(np.int64).max).min(axis=1))
        if (lower == labels).all():
            return labels
        labels = lower
