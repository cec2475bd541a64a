"""Estimators for very large tables: distinct counts, quantiles, heavy hitters
and reproducible samples.

Each runs in a single pass with partial aggregation and a fixed-size state per
task: HyperLogLog sketches for distinct counts, Greenwald-Khanna summaries for
quantiles and frequent-items sketches for heavy hitters.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.versions import HEADER_COLUMNS, current_order_headers


def _current_order_fields(header: DataFrame, *fields: str) -> DataFrame:
    """Per order, the named fields of its highest revision, with a hash aggregate
    (each max_by keeps a fixed-width buffer, so partial aggregation applies)."""
    return header.groupBy("sales_order_id").agg(
        *[F.max_by(f, "revision_number").alias(f) for f in fields]
    )


def approx_distinct_customers_by_month(header: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per order month and territory.

    Uses mergeable HyperLogLog sketches with 2^lg_config_k buckets (at most
    16 KB per group at the default 14, a relative standard error near 0.8%).
    Small groups are counted exactly: the sketch keeps a list of hashed
    values until it fills, so a month with few customers is not off by one.
    """
    orders = _current_order_fields(header, "order_date", "territory_id", "customer_id")
    return orders.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "territory_id"
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("est_customers"))


def approx_order_value_quantiles(
    summary: DataFrame, territory: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile order value per territory sales group.

    The rank error is at most 1/accuracy of the group's order count, and every
    returned value is one of the group's order values.
    """
    ter = territory.select(F.col("territory_id").alias("t_id"), "sales_group")
    orders = summary.where(F.col("total_amount").isNotNull()).select("territory_id", "total_amount")
    joined = orders.join(ter, orders["territory_id"] == ter["t_id"], "left")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy("sales_group").agg(F.count(F.lit(1)).alias("order_cnt"), q.alias("_q"))
    return agg.select(
        "sales_group",
        "order_cnt",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_products(detail: DataFrame, share: float = 0.01, counters: int = 8192) -> DataFrame:
    """Products found on at least `share` of all order lines, with estimated counts.

    Each task keeps a frequent-items sketch of at most `counters` products, and the sketches
    are merged. An estimate is never below the true count, and above it by at most 3.5 /
    counters of all lines, so every product at or above the share is reported.
    """
    # At most 1 / share products reach the share; the rest is room for NULL and for estimates above the count.
    places = 2 * math.ceil(1 / share)
    top = F.expr(f"approx_top_k(product_id, {places}, {counters})")
    found = detail.agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select("n", F.explode("top").alias("t"))
    return found.where((F.col("t.count") >= share * F.col("n")) & F.col("t.item").isNotNull()).select(
        F.col("t.item").alias("product_id"), F.col("t.count").cast("double").alias("est_lines")
    )


def sample_orders_by_territory(header: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of current orders.

    Each order is kept when a seeded hash of its id falls below the fraction, so
    the sample does not depend on partitioning and each territory is sampled at
    the same rate. The decision depends only on the order id, so it is applied
    before the current-version reduction and only sampled orders are shuffled.
    """
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("sales_order_id"), F.lit(seed)), F.lit(buckets)) < F.lit(
        int(round(fraction * buckets))
    )
    return current_order_headers(header.where(keep)).select(*HEADER_COLUMNS)
