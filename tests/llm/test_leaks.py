"""Benchmark passages in documents against a search of every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from martforge.llm.benchmark_leaks import WORD, find_leaks

SCHEMA = "doc_id long, text string, item string, row long, words string"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text: str | None, items: list[tuple], window: int) -> tuple:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(len(item), window)
        passages = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in passages:
                hit.update(range(i, i + n))
                found.add(item_id)
    return len(own), len(hit), sorted(found - {None})


def test_every_repeated_passage_is_found(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") * rng.randrange(1, 3)
    items = [(str(i), " ".join(word() for _ in range(rng.randrange(1, 30)))) for i in range(40)]
    items += [("40", items[0][1].upper()), (None, "one two three"), ("41", None), ("42", " ... "), ("43", "É é x"), ("44", "a " * 30)]
    texts = [None, "", "?!", "One, two\nTHREE", "é é x", "É é X", "a " * 500]
    for _, item in items[:40]:
        own = words(item)
        cut = rng.randrange(len(own))
        texts.append(" ".join([word() for _ in range(50)] + own[cut:] + [word() for _ in range(9)] + own))
    df = spark.createDataFrame([(i, t, "x", 0, "y") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in find_leaks(df, benchmark, window=6).collect()}
    assert got == {i: searched(text, items, 6) for i, text in enumerate(texts)}


def test_rows_with_equal_or_no_ids_are_judged_apart(spark):
    df = spark.createDataFrame([(1, "x a b c"), (1, "a b c a b c"), (1, "x"), (None, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "a b c"), (7, "a b c")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r.item_ids) for r in find_leaks(df, benchmark).collect())
    assert got == [(0, 3, 3, ["7"]), (1, 1, 0, []), (1, 4, 3, ["7"]), (1, 6, 6, ["7"])]


def test_reordered_passage_is_near(spark):
    filler = " ".join(f"f{i}" for i in range(100))
    texts = ["d the b the a c the", f"a {filler} b {filler} c {filler} d", "a b c the the the", filler]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "the a the b the c d")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.near_item_ids) for r in find_leaks(df, benchmark).collect()}
    assert got == {0: (0, ["1"]), 1: (0, []), 2: (0, []), 3: (0, [])}


def test_empty_tables(spark):
    texts = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = texts.withColumnRenamed("doc_id", "item_id")
    assert find_leaks(texts.where("false"), items).count() == 0
    row = find_leaks(texts, items.where(F.lit(False))).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.near_item_ids) == (3, 0, [], [])
