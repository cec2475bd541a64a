"""Skew-proof paths give the same answers as the plain ones."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.operators import facts
from martforge.operators.ranking import number_within_groups, value_rank_counts
from martforge.sources import read_table


def test_orders_are_numbered_across_slices(spark, sources_dir):
    header = read_table(spark, sources_dir, "sales_order_header")
    detail = read_table(spark, sources_dir, "sales_order_detail")
    whole = facts.fact_sales(header, detail)
    sliced = facts.fact_sales(header, detail, slice_line_ids=2)
    assert whole.exceptAll(sliced).count() == 0
    assert sliced.exceptAll(whole).count() == 0


def test_moved_line_and_order_over_several_slices(spark):
    # Made-up current lines: order 1 spans three slices of ten ids, order 2 lies in one.
    ids = {1: [3, 9, 11, 12, 25], 2: [14, 13]}
    lines = spark.createDataFrame([(o, i) for o, own in ids.items() for i in own], "sales_order_id long, sales_order_detail_id long")
    got = {tuple(r) for r in facts.number_order_lines(lines, 10).collect()}
    assert got == {(o, i, n) for o, own in ids.items() for n, i in enumerate(sorted(own), 1)}


def test_number_within_groups_handles_one_giant_group(spark):
    # Made-up rows: one group holds most rows, as a hot key would.
    rows = [(1, i) for i in range(5000)] + [(2, i) for i in range(7)] + [(3, 10 - i) for i in range(3)]
    df = spark.createDataFrame(rows, "g long, k long")
    got = number_within_groups(df, "g", "k", "n", partitions=16)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k")).cast("bigint"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_value_rank_counts_match_brute_force(spark):
    # Made-up values with heavy repeats and a NULL.
    values = [5] * 300 + [1, 2, 2, 3, 9, 9, 9, None] + list(range(100, 140))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r["v"]: (r["n_equal"], r["n_below"]) for r in value_rank_counts(df, "v", partitions=7).collect()}
    present = [v for v in values if v is not None]
    expected = {v: (present.count(v), sum(1 for x in present if x < v)) for v in set(present)}
    assert got == expected


def test_purchase_gaps_with_one_customer_on_a_third_of_the_orders(spark):
    from martforge.operators import analytics

    # Made-up order summary: customer 1 places a third of all orders, often
    # several on one day; the others order a few times each.
    rows = []
    oid = 0
    for i in range(900):
        oid += 1
        rows.append((oid, 1, 20130101 + (i // 3) % 28))
    for c in range(2, 302):
        for j in range(6):
            oid += 1
            rows.append((oid, c, 20130101 + (c * 7 + j * 5) % 28))
    summary = spark.createDataFrame(rows, "sales_order_id long, customer_id long, date_key int")
    got = {r["customer_id"]: tuple(r)[1:] for r in analytics.repeat_purchase_gaps(summary).collect()}
    by_customer = {}
    for order_id, customer, key in rows:
        by_customer.setdefault(customer, []).append((key - 20130100, order_id))
    for customer, orders in by_customer.items():
        days = [d for d, _ in sorted(orders)]
        gaps = [b - a for a, b in zip(days, days[1:])]
        expected = (len(days), len(days) - 1, sum(gaps) / len(gaps), max(gaps), min(gaps))
        assert got[customer][:2] == expected[:2]
        assert abs(got[customer][2] - expected[2]) < 1e-9
        assert got[customer][3:] == expected[3:]
