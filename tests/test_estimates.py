"""Estimators stay within their stated error, samples are reproducible, and the
models learn what they should."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.operators import approximate
from martforge.operators.versions import current_order_headers
from martforge.sources import read_table


def test_distinct_customer_estimates_within_five_percent(spark, duck, sources_dir):
    est = {(r["year"], r["month"], r["territory_id"]): r["est_customers"]
           for r in jobs.approx_distinct_customers_by_month(spark, sources_dir).collect()}
    exact = duck.execute("""
        WITH c AS (SELECT * FROM sales_order_header
                   QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1)
        SELECT CAST(year(order_date) AS INT), CAST(month(order_date) AS INT), territory_id,
               count(DISTINCT customer_id) FROM c GROUP BY ALL""").fetchall()
    assert set(est) == {(y, m, t) for y, m, t, _ in exact}
    for y, m, t, n in exact:
        assert abs(est[(y, m, t)] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_error(spark, sources_dir):
    summary = jobs.fact_sales_summary(spark, sources_dir)
    territory = read_table(spark, sources_dir, "sales_territory")
    got = {r["sales_group"]: r for r in approximate.approx_order_value_quantiles(summary, territory).collect()}
    values = {}
    groups = {r["territory_id"]: r["sales_group"] for r in territory.collect()}
    for r in summary.where(F.col("total_amount").isNotNull()).collect():
        values.setdefault(groups.get(r["territory_id"]), []).append(float(r["total_amount"]))
    assert set(got) == set(values)
    for group, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[group]["order_cnt"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[group][col]
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, rel_tol=1e-12)]
            assert ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_heavy_hitters_meet_the_thresholds(spark, sources_dir):
    detail = read_table(spark, sources_dir, "sales_order_detail")
    n = detail.count()
    exact = {r["product_id"]: r["count"] for r in detail.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["est_lines"] for r in approximate.approx_top_products(detail).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.001 * n
    assert max(exact, key=exact.get) in got


def test_sample_is_reproducible_and_sized(spark, sources_dir):
    header = read_table(spark, sources_dir, "sales_order_header")
    a = approximate.sample_orders_by_territory(header, 0.01, seed=5)
    b = approximate.sample_orders_by_territory(header.repartition(3), 0.01, seed=5)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    ids = [r["sales_order_id"] for r in rows]
    assert len(ids) == len(set(ids))
    current = current_order_headers(header)
    assert a.exceptAll(current).count() == 0
    sizes = {r["territory_id"]: r["count"] for r in current.groupBy("territory_id").count().collect()}
    sampled = {r["territory_id"]: r["count"] for r in a.groupBy("territory_id").count().collect()}
    for t, n in sizes.items():
        assert abs(sampled.get(t, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_channel_propensity_beats_chance_on_held_out_customers(spark, sources_dir):
    scored = jobs.channel_propensity_model(spark, sources_dir).where("held_out").collect()
    assert scored
    hits = sum((r["online_share"] >= 0.5) == r["predicted_online"] for r in scored)
    majority = max(sum(r["online_share"] >= 0.5 for r in scored), sum(r["online_share"] < 0.5 for r in scored))
    assert hits >= majority


def test_segments_assign_every_customer_once(spark, sources_dir):
    seg = jobs.customer_segments_kmeans(spark, sources_dir)
    rows = seg.collect()
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert {r["segment"] for r in rows} == set(range(5))
    means = sorted((r["segment"], r["m"]) for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).collect())
    assert [m for _, m in means] == sorted(m for _, m in means)


def test_heavy_hitters_with_one_product_on_a_third_of_the_lines(spark):
    # Made-up lines: product 7 holds a third of them, then a long tail.
    rows = [(7,)] * 3000 + [(1000 + i % 4000,) for i in range(6000)]
    detail = spark.createDataFrame(rows, "product_id long").repartition(6)
    got = {r["product_id"]: r["est_lines"] for r in approximate.approx_top_products(detail, counters=1024).collect()}
    n = len(rows)
    assert set(got) == {7}
    assert abs(got[7] - 3000) <= 3.5 * n / 1024


def _counted(spark, df):
    """df through a step that counts the rows it computes, and the count."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), computed
