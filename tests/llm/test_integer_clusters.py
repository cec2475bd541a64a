"""Integer centroids against the same rounds in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

from martforge.llm.integer_clusters import cluster_vectors


def expected(rows: list[tuple], clusters: int, rounds: int) -> tuple[list, list]:
    vectors = [(key, [math.floor(64 * x) for x in vector]) for key, vector in rows]
    digest = lambda key: hashlib.sha256(f"1:{key}".encode()).hexdigest()
    centroids = [x for _, x in sorted(vectors, key=lambda v: (digest(v[0]), v[1]))[:clusters]]
    nearest = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, x in vectors:
            members[nearest(x)[1]].append(x)
        for i, group in members.items():
            centroids[i] = [sum(column) // len(group) for column in zip(*group)]
    return sorted((key, *reversed(nearest(x))) for key, x in vectors), centroids


def test_rounds(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-2, 2) for _ in range(3)]) for i in range(60)]
    # Repeated vectors leave clusters empty and make ties.
    rows += [(100 + i, [0.5, -0.5, 0.25]) for i in range(40)]
    odd = [None, [], [1.0, 2.0], [1.0, None, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0], [1e30, 0.0, 0.0]]
    table = [(key, vector, 0, "x") for key, vector in rows + [(200 + i, vector) for i, vector in enumerate(odd)]]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, cluster int, x string")
    found = cluster_vectors(df, dimensions=3, clusters=8)
    assigned, centroids = expected(rows, 8, 3)
    got = sorted(tuple(row) for row in found.assigned.collect())
    assert (got, found.centroids) == (assigned, centroids)
    assert found.inertia == [sum(d for _, c, d in assigned if c == i) for i in range(8)]


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0]), (None, [3.0]), (None, [3.0])], "vec_id long, embedding array<float>")
    found = cluster_vectors(df, dimensions=1)
    assert sorted((r.id or 0, r.distance) for r in found.assigned.collect()) == [(0, 0), (0, 0), (1, 0)]
    assert cluster_vectors(df.where("false"), dimensions=1).assigned.count() == 0
