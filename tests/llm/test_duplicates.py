"""Near duplicates of vectors, documents and lines against brute force."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import numpy as np
import pytest
from martforge.llm import line_duplicates, vector_duplicates
from martforge.llm.components import connected_components
from martforge.llm.line_duplicates import lines_at, remove_repeated_lines
from martforge.llm.shingle_groups import link_documents
from martforge.llm.stored import stored
from martforge.llm.vector_duplicates import link_vectors


def components(ids, edges):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def near_copies(n: int, words: int, edits: int) -> list[str]:
    """Made-up texts: copies of one text, each with some words replaced, and unrelated ones."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    texts = []
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(edits + 1)):
            copy[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    return texts + [" ".join(f"y{rng.randrange(10**6)}" for _ in range(words)) for _ in range(n)]


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))) if words else frozenset()


def alike(a: frozenset, b: frozenset, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def test_path_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201)], "a long, b long")
    assert dict(connected_components(edges).collect()) == {i: 0 for i in range(101)} | {200: 200, 201: 200}


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_documents(spark, width, percent):
    texts = [None, "", "one two", "one two", "ONE two", *near_copies(40, 120, 6)]
    sets = [shingles(t, width) for t in texts]
    edges = [(i, j) for i in range(len(sets)) for j in range(i) if alike(sets[i], sets[j], percent)]
    want = components(range(len(sets)), edges)
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(df, width=width, percent=percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_lines(spark):
    fifteen = [f"z{i}" for i in range(15)]
    lines = ["", "Short line", "short  LINE", *near_copies(30, 50, 4), *near_copies(20, 8, 2)]
    # One word of 15 differs, words are swapped or repeated, and one line shares only common words.
    lines += [" ".join(fifteen), " ".join(["y", *fifteen[1:]]), " ".join(fifteen[::-1]), " ".join(fifteen * 2), "z1 z2 short"]
    texts = ["\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)]
    seen, want = [], {}
    for key, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            own = shingles(line, 1)
            if not own or not any(alike(own, other, 80) for other in seen):
                kept.append(line)
            if own:
                seen.append(own)
        want[key] = "\n".join(kept)
    df = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(df).collect()} == want | {99: None}


def test_dividers_of_any_length_are_alike(spark):
    texts = ["* * * * *", "* * * * * *\n* * *", "*  * * * * * * * *\n- - - - - -", "* * * * * x\n* * * * * **"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in remove_repeated_lines(df).collect()} == {0: [], 1: [0, 1], 2: [0], 3: []}


def test_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    vectors = np.concatenate([base + rng.normal(scale=s, size=base.shape) for s in (0, 0, 0.1, 0.3)]).tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = components(range(len(vectors)), zip(*np.nonzero(linked)))
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(df).collect()}
    rows = {i: (int(linked[i].sum()), want[i], want[i] == i) for i in range(len(vectors))}
    assert got == rows | {len(vectors) + k: (0, len(vectors) + k, True) for k in range(len(odd))}


def test_no_link_is_lost_between_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL_VECTORS", 50)
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 120)
    rng = np.random.default_rng(8)
    # A group that fills many cells, some tight small groups, and unrelated vectors.
    centres = np.repeat(rng.normal(size=(41, 16)), [600] + [10] * 40, axis=0)
    vectors = np.concatenate([centres + rng.normal(scale=0.25, size=centres.shape), rng.normal(size=(500, 16))])
    vectors = vectors[rng.permutation(len(vectors))]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = components(range(len(vectors)), list(zip(*np.nonzero(linked))))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    assert got == {i: (int(linked[i].sum()), want[i]) for i in range(len(vectors))}


def test_empty_tables(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    assert link_documents(texts).count() == remove_repeated_lines(texts).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_stored_steps_leave_no_shuffle_files(spark):
    folder = Path(spark.conf.get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", "/tmp")))
    shuffled = lambda: set(folder.glob("blockmgr-*/*/shuffle_*.data"))
    before = shuffled()
    assert stored(spark.range(10_000).repartition(3, "id"), "numbers").count() == 10_000
    # Spark deletes them in the background; those of the count itself may stay.
    rows = lambda: [file for file in shuffled() - before if file.exists() and file.stat().st_size > 2000]
    for _ in range(50):
        if not rows():
            break
        time.sleep(0.2)
    assert rows() == []


def test_lines_are_looked_up_by_place(spark):
    documents = spark.createDataFrame(
        [(None, 1, "a\nb\nc"), (7, 2, "d\n\ne"), (7, 2, "d\n\ne"), (8, 3, None)], "key long, row long, text string"
    )
    wanted = spark.createDataFrame([(0, None, 1, 2), (1, 7, 2, 0), (2, 7, 2, 9)], "id long, key long, row long, at int")
    assert sorted(map(tuple, lines_at(documents, wanted).collect())) == [(0, "c"), (1, "d")]


def test_unrelated_long_lines_are_not_compared_in_full(spark, monkeypatch):
    """Made-up lines of 50 to 300 words; all hold the same rare words, but few are alike."""
    compared = []
    matched = line_duplicates._matched
    monkeypatch.setattr(line_duplicates, "_matched", lambda pairs, *rest: compared.append(pairs.count()) or matched(pairs, *rest))
    rng = random.Random(4)
    texts = [" ".join(["rare", *(f"w{rng.randrange(3000)}" for _ in range(n))]) for n in range(50, 300, 5)]
    texts += [f"{text} more words" for text in texts[::5]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.doc_id for r in remove_repeated_lines(df).where("size(removed_lines) > 0").collect()}
    assert removed == set(range(50, 60))
    assert sum(compared) < 40
