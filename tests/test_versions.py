"""Only rows whose key repeats are dealt out, and each order line is shuffled once."""

from __future__ import annotations

from pathlib import Path

from martforge.operators import facts
from martforge.operators.change_log import version_changes
from martforge.operators.order_documents import write_documents
from martforge.operators.versions import LINE_SCHEMA, current_order_lines, with_mark, with_repeats


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_repeated_keys_are_marked(spark):
    df = spark.range(5000).selectExpr("id AS k").union(spark.createDataFrame([(7,), (7,), (4999,), (None,), (None,)], "k long"))
    marked = [r.k for r in with_repeats(df, "k").where("_repeats").collect()]
    assert {7, 4999, None} <= set(marked) and len(marked) < 20
    assert with_repeats(df, "k").count() == 5005


def test_rows_are_marked_by_a_set_of_keys_without_a_shuffle(spark):
    rows = spark.range(1000).repartition(3).localCheckpoint()
    marked = with_mark(rows, "id", spark.range(0, 1000, 10).withColumnRenamed("id", "key"), "_found")
    assert {r.id for r in marked.where("_found").collect()} >= set(range(0, 1000, 10))
    assert marked.count() == 1000 and marked.where("_found").count() < 110
    assert marked.rdd.getNumPartitions() == 3


def test_current_lines_with_and_without_older_versions(spark):
    # Made-up lines: 1 has two versions and a copy, 2 and 3 have one.
    rows = [(1, 1), (1, 2), (1, 2), (2, 1), (3, 1)]
    columns = [
        f"CAST({({'sales_order_detail_id': 'id', 'order_qty': 'v'}).get(name, 'NULL')} AS {kind}) AS {name}"
        if name != "modified_date" else "make_timestamp_ntz(2015, 1, v, 0, 0, 0) AS modified_date"
        for name, kind in (column.split() for column in LINE_SCHEMA.split(", "))
    ]
    current = current_order_lines(spark.createDataFrame(rows, "id long, v int").selectExpr(*columns))
    assert sorted((r.sales_order_detail_id, r.order_qty) for r in current.collect()) == [(1, 2), (2, 1), (3, 1)]
    assert "_marks" in _plan(current)


def test_change_log_looks_at_repeated_keys_only(spark):
    feed = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "a")], "k long, v int, name string").selectExpr(
        "*", "make_timestamp_ntz(2015, 1, v, 0, 0, 0) AS modified_date"
    )
    log = version_changes(feed, "thing", "k", "v", ["k", "v", "name"])
    assert [(r.entity_id, r.version, r.old_value, r.new_value) for r in log.collect()] == [(1, 2, "a", "b")]
    assert "_marks" in _plan(log)


def test_numbered_lines_get_the_columns_of_their_order(spark):
    lines = spark.createDataFrame([(1, 3), (1, 14), (1, 12), (2, 5), (None, 6)], "sales_order_id long, sales_order_detail_id long")
    orders = spark.createDataFrame([(1, "x"), (3, "y")], "sales_order_id long, note string")
    got = facts.number_order_lines(lines, 10, orders).select("sales_order_id", "sales_order_detail_id", "line_item", "note")
    assert sorted(map(tuple, got.collect())) == [(1, 3, 1, "x"), (1, 12, 2, "x"), (1, 14, 3, "x")]


def test_documents_are_stored_compressed(spark, tmp_path):
    documents = spark.createDataFrame([(1, "Retail")], "sales_order_id long, channel string")
    assert [(r.sales_order_id, r.channel) for r in write_documents(documents, str(tmp_path / "docs")).collect()] == [(1, "Retail")]
    assert list(Path(tmp_path / "docs").glob("part-*.json.gz"))
