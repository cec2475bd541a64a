"""Audit building blocks: row fingerprints, rule explosion and lookups."""

from __future__ import annotations

from pyspark.sql import functions as F

from martforge.operators import quality


def test_duplicate_keys_compare_whole_rows_with_nulls_equal(spark):
    # Made-up rows: key 1 has an exact repeat and a conflicting version whose
    # NULL sits in a different column; key 2 repeats a row that is all NULLs.
    rows = [(1, None, 5), (1, None, 5), (1, 5, None), (2, None, None), (2, None, None), (3, 1, 1)]
    df = spark.createDataFrame(rows, "k long, a long, b long")
    got = {r["key_value"]: (r["row_cnt"], r["version_cnt"]) for r in quality.duplicate_keys(df, "k", "t").collect()}
    assert got == {1: (3, 2), 2: (2, 1)}


def test_broken_rules_lists_each_broken_rule_once_and_skips_unknown(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id long, v long")
    rules = [("negative", F.col("v") < 0), ("missing", F.col("v").isNull()), ("odd", F.col("id") % 2 == 1)]
    got = sorted(tuple(r) for r in quality.broken_rules(df, rules, ["id"], "rule").collect())
    assert got == [(1, "odd"), (2, "missing"), (3, "negative"), (3, "odd")]


def test_lookup_flag_is_false_for_null_and_unknown_ids(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    ids = spark.createDataFrame([(1,), (1,)], "id long")
    got = {r["x"]: r["found"] for r in quality.lookup_flag(df, "x", ids, "id", "found").collect()}
    assert got == {1: True, 2: False, None: False}
