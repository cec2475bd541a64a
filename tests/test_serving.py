"""Comparing builds, serving reports from them, and staging only some columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans import build, build_sql, changes, serving
from martforge.plans.storage import read_dataset, write_dataset
from martforge.sources import STAGED_SUBSETS, read_sources
from tests.conftest import assert_same_rows


def test_stored_tables_are_well_compressed(spark, tmp_path):
    rows = spark.range(50_000).selectExpr("id", "sha2(cast(id % 20000 AS string), 256) AS text").coalesce(1)
    rows.write.parquet(str(tmp_path / "default"))
    write_dataset(rows, str(tmp_path / "stored"))
    default, stored = (sum(f.stat().st_size for f in (tmp_path / n).glob("*.parquet")) for n in ("default", "stored"))
    assert stored < 0.8 * default
    assert read_dataset(spark, str(tmp_path / "stored")).exceptAll(rows).count() == 0


def test_only_orders_that_differ_are_compared_by_line(spark):
    before = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (None, 1, "a"), (3, 1, "a")], "o int, n int, v string")
    after = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, "b"), (None, 1, None), (4, 1, "a")], "o int, n int, v string")
    assert {r.o for r in changes._differing(before, after, "o").collect()} == {2, None, 3, 4}
    found = {r.o: r.change for r in changes.changed_keys(before, after, ("o", "n")).collect()}
    assert found == {2: "changed", None: "changed", 3: "removed", 4: "added"}


def test_changed_keys(spark):
    schema = "k string, n int, a string, b string"
    before = spark.createDataFrame([(None, 1, "x", None), ("a", 1, "x", None), ("b", 1, "x", "y"), ("c", None, "x ", "")], schema)
    after = spark.createDataFrame([(None, 1, "x", None), ("a", 1, None, "x"), ("c", None, "x", ""), ("d", 1, "x", "y")], schema)
    found = {r.k: r.change for r in changes.changed_keys(before, after, ("k", "n")).collect()}
    assert found == {"a": "changed", "b": "removed", "c": "changed", "d": "added"}
    assert changes.changed_keys(before, before, ("k", "n")).count() == 0


def test_served_reports_change_with_the_next_build_only(spark, sources_dir, tmp_path):
    sources, root = read_sources(spark, sources_dir), str(tmp_path / "served")
    first = serving.serve_mart(spark, sources, root)
    totals = {r.report: tuple(r)[1:] for r in first.collect()}
    assert set(totals) == set(serving.REPORTS)
    for name in ("sales_by_special_offer", "sales_by_customer_type"):
        assert_same_rows(first_report(spark, root, name).collect(), getattr(jobs, name)(spark, sources_dir).collect())
    rows = spark.table("fact_sales").count()

    # Half of the orders vanish from the sources; a build of them stops before its facts.
    halved = {**sources, "sales_order_header": sources["sales_order_header"].where("sales_order_id % 2 = 0")}

    def stop(name):
        if name == "dim_customer":
            raise build.BuildInterrupted(name)

    with pytest.raises(build.BuildInterrupted):
        build.build_mart(spark, halved, f"{root}/builds/stopped", on_written=stop)
    serving.publish_build(spark, root)
    assert spark.table("fact_sales").count() == rows

    old = serving.publish_build(spark, root)
    second = {r.report: tuple(r)[1:] for r in serving.serve_mart(spark, halved, root).collect()}
    assert second["sales_by_order"][0] < totals["sales_by_order"][0] and spark.table("fact_sales").count() < rows

    compared = changes.compare_builds(spark, old, serving.publish_build(spark, root), str(tmp_path / "changes"))
    by_name = {r.dataset: r for r in compared.collect()}
    assert set(by_name) == set(build.DIMENSIONS + build.FACTS)
    orders = by_name["fact_sales_summary"]
    assert orders.removed > 0 and (orders.added, orders.changed) == (0, 0)
    assert (orders.rows_before, orders.rows_after) == (orders.removed + orders.unchanged, orders.unchanged)
    assert read_dataset(spark, str(tmp_path / "changes/fact_sales_summary")).count() == orders.removed
    assert by_name["dim_customer"].unchanged == by_name["dim_customer"].rows_after


def first_report(spark, root, name):
    return read_dataset(spark, f"{serving.publish_build(spark, root)}/reports/{name}")


def test_column_subsets(spark, duck, sources_dir, tmp_path):
    sources, target = read_sources(spark, sources_dir), str(tmp_path)
    for _ in range(2):  # a rerun replaces the copies
        got = build.stage_column_subsets(spark, sources, target)
        assert_same_rows(got.collect(), duck.execute(build_sql.STAGE_COLUMN_SUBSETS).fetchall())
    for table, columns in STAGED_SUBSETS.items():
        staged = read_dataset(spark, f"{target}/stg_{table}")
        assert staged.columns == columns
        assert staged.exceptAll(sources[table].select(*columns)).count() == 0


def test_column_subsets_of_an_empty_table(spark, tmp_path):
    empty = {"t": spark.createDataFrame([], "a int, b string").where(F.col("a") > 1)}
    assert [tuple(r) for r in build.stage_column_subsets(spark, empty, str(tmp_path), {"t": ["b"]}).collect()] == [("t", "b", 0, 0)]
