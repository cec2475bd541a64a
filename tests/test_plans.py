"""Physical plans stay JVM-side, avoid cartesian products, prune columns and
declare the fact lazily."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from martforge import jobs
from martforge.operators import dimensions, facts
from martforge.sources import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "name",
    ["fact_sales", "fact_sales_summary", "sales_by_order", "orders_per_month", "dim_customer",
     "sales_by_country_channel_month", "referential_integrity_audit", "special_offer_compliance"],
)
def test_no_python_and_no_cartesian_product(spark, sources_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sources_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in CROSS_NODES), plan


def test_fact_plan_starts_no_job(spark, sources_dir):
    header = read_table(spark, sources_dir, "sales_order_header")
    detail = read_table(spark, sources_dir, "sales_order_detail")
    spark.sparkContext.setJobGroup("lazy-fact", "the fact is only declared")
    try:
        facts.fact_sales(header, detail)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("lazy-fact")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_scans_read_only_needed_columns(spark, sources_dir):
    plan = _plan(jobs.sales_by_order(spark, sources_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        for unused in ("carrier_tracking_number", "comment", "purchase_order_number", "due_date"):
            assert unused not in schema


def test_version_reduction_limits_groups_before_the_shuffle(spark, sources_dir):
    plan = _plan(jobs.current_order_lines(spark, sources_dir))
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:]


def test_customers_without_a_store_are_spread(spark):
    customers = spark.range(20_000).selectExpr(
        "id AS customer_id", "IF(id % 10 = 0, id, NULL) AS person_id", "IF(id = 7, id, NULL) AS store_id"
    )
    people = spark.range(20_000).selectExpr("id AS entity_id", "'IN' AS person_type", "'A' AS first_name", "'B' AS last_name")
    stores = spark.range(20_000).selectExpr("id AS entity_id", "'Shop' AS name")
    spread = dimensions._look_up(customers, people.selectExpr("entity_id AS per_id"), "person_id", "per_id", "customer_id")
    assert spread.where("per_id IS NOT NULL").count() == 2_000 and spread.count() == 20_000
    rows = dimensions.dim_customer(customers, people, stores)
    assert {r["sold_to_name"]: r["count"] for r in rows.groupBy("sold_to_name").count().collect()} == {
        "A B": 2_000, "Shop": 1, None: 17_999,
    }
    joined = dimensions._look_up(
        customers.hint("merge"), stores.selectExpr("entity_id AS shop"), "store_id", "shop", "customer_id"
    )
    assert re.search(r"hashpartitioning\(store_id#\w+, _spread#", _plan(joined))
