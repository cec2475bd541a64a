"""Each job over the sf0.01 source tables equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.operators import (
    analytics_sql,
    calendar,
    change_log_sql,
    customers_sql,
    dimensions_sql,
    facts_sql,
    order_documents_sql,
    quality_sql,
    recommendations_sql,
    reports,
    reports_sql,
    restatement_sql,
)
from tests.conftest import assert_same_rows

CASES = {
    "dim_calendar": (jobs.dim_calendar, dimensions_sql.DIM_CALENDAR),
    "dim_product": (jobs.dim_product, dimensions_sql.DIM_PRODUCT),
    "dim_product_with_orphans": (jobs.dim_product_with_orphans, dimensions_sql.DIM_PRODUCT_WITH_ORPHANS),
    "dim_channel": (jobs.dim_channel, dimensions_sql.DIM_CHANNEL),
    "dim_sales_territory": (jobs.dim_sales_territory, dimensions_sql.DIM_SALES_TERRITORY),
    "dim_sales_territory_main": (jobs.dim_sales_territory_main, dimensions_sql.DIM_SALES_TERRITORY_MAIN),
    "dim_customer": (jobs.dim_customer, dimensions_sql.DIM_CUSTOMER),
    "dim_customer_skip_null_names": (jobs.dim_customer_skip_null_names, dimensions_sql.DIM_CUSTOMER_SKIP_NULL_NAMES),
    "dim_sales_person": (jobs.dim_sales_person, dimensions_sql.DIM_SALES_PERSON),
    "dim_special_offer": (jobs.dim_special_offer, dimensions_sql.DIM_SPECIAL_OFFER),
    "dim_ship_method": (jobs.dim_ship_method, dimensions_sql.DIM_SHIP_METHOD),
    "current_order_headers": (jobs.current_order_headers, facts_sql.CURRENT_ORDER_HEADERS),
    "current_order_lines": (jobs.current_order_lines, facts_sql.CURRENT_ORDER_LINES),
    "fact_sales": (jobs.fact_sales, facts_sql.FACT_SALES),
    "fact_sales_uplift": (jobs.fact_sales_uplift, facts_sql.FACT_SALES_UPLIFT),
    "fact_sales_match_day": (jobs.fact_sales_match_day, facts_sql.FACT_SALES_MATCH_DAY),
    "fact_sales_summary": (jobs.fact_sales_summary, facts_sql.FACT_SALES_SUMMARY),
    "orders_per_month": (jobs.orders_per_month, reports_sql.ORDERS_PER_MONTH_2014),
    "open_order_backlog": (jobs.open_order_backlog, reports_sql.OPEN_ORDER_BACKLOG),
    "product_category_listing": (jobs.product_category_listing, reports_sql.PRODUCT_CATEGORY_LISTING),
    "product_category_listing_by_category": (
        jobs.product_category_listing_by_category, reports_sql.PRODUCT_CATEGORY_LISTING_BY_CATEGORY,
    ),
    "customer_order_history": (jobs.customer_order_history, analytics_sql.CUSTOMER_ORDER_HISTORY),
    "customer_rfm_scores": (jobs.customer_rfm_scores, analytics_sql.CUSTOMER_RFM_SCORES),
    "repeat_purchase_gaps": (jobs.repeat_purchase_gaps, analytics_sql.REPEAT_PURCHASE_GAPS),
    "product_pair_affinity": (jobs.product_pair_affinity, analytics_sql.PRODUCT_PAIR_AFFINITY),
    "basket_size_distribution": (jobs.basket_size_distribution, analytics_sql.BASKET_SIZE_DISTRIBUTION),
    "weekday_sales_profile": (jobs.weekday_sales_profile, analytics_sql.WEEKDAY_SALES_PROFILE),
    "weekly_sales_both_week_numbers": (
        jobs.weekly_sales_both_week_numbers, analytics_sql.WEEKLY_SALES_BOTH_WEEK_NUMBERS,
    ),
    "store_sales_person_coverage": (jobs.store_sales_person_coverage, analytics_sql.STORE_SALES_PERSON_COVERAGE),
    "new_vs_returning_customers": (jobs.new_vs_returning_customers, analytics_sql.NEW_VS_RETURNING_CUSTOMERS),
    "daily_sales_zero_filled": (jobs.daily_sales_zero_filled, analytics_sql.DAILY_SALES_ZERO_FILLED),
    "monthly_active_customers": (jobs.monthly_active_customers, analytics_sql.MONTHLY_ACTIVE_CUSTOMERS),
    "discount_depth_by_category": (jobs.discount_depth_by_category, analytics_sql.DISCOUNT_DEPTH_BY_CATEGORY),
    "territory_year_over_year": (jobs.territory_year_over_year, analytics_sql.TERRITORY_YEAR_OVER_YEAR),
    "top_products_per_category": (jobs.top_products_per_category, analytics_sql.TOP_PRODUCTS_PER_CATEGORY),
    "sales_by_country_channel_month": (
        jobs.sales_by_country_channel_month, analytics_sql.SALES_BY_COUNTRY_CHANNEL_MONTH,
    ),
    "sales_by_year_quarter_group": (jobs.sales_by_year_quarter_group, analytics_sql.SALES_BY_YEAR_QUARTER_GROUP),
    "sales_by_product_category": (jobs.sales_by_product_category, analytics_sql.SALES_BY_PRODUCT_CATEGORY),
    "sales_rollup_product_hierarchy": (
        jobs.sales_rollup_product_hierarchy, analytics_sql.SALES_ROLLUP_PRODUCT_HIERARCHY,
    ),
    "sales_by_customer_type": (jobs.sales_by_customer_type, analytics_sql.SALES_BY_CUSTOMER_TYPE),
    "sales_by_sales_person": (jobs.sales_by_sales_person, analytics_sql.SALES_BY_SALES_PERSON),
    "sales_by_special_offer": (jobs.sales_by_special_offer, analytics_sql.SALES_BY_SPECIAL_OFFER),
    "ship_method_lead_time": (jobs.ship_method_lead_time, analytics_sql.SHIP_METHOD_LEAD_TIME),
    "monthly_channel_pivot": (jobs.monthly_channel_pivot, analytics_sql.MONTHLY_CHANNEL_PIVOT),
    "running_monthly_revenue": (jobs.running_monthly_revenue, analytics_sql.RUNNING_MONTHLY_REVENUE),
    "product_price_drift": (jobs.product_price_drift, analytics_sql.PRODUCT_PRICE_DRIFT),
    "sales_person_quota_attainment": (
        jobs.sales_person_quota_attainment, analytics_sql.SALES_PERSON_QUOTA_ATTAINMENT,
    ),
    "month_close_restatement": (jobs.month_close_restatement, restatement_sql.MONTH_CLOSE_RESTATEMENT),
    "customer_sales_concentration": (jobs.customer_sales_concentration, customers_sql.CUSTOMER_SALES_CONCENTRATION),
    "customer_cohort_retention": (jobs.customer_cohort_retention, customers_sql.CUSTOMER_COHORT_RETENTION),
    "order_change_log": (jobs.order_change_log, change_log_sql.ORDER_CHANGE_LOG),
    "order_documents": (
        lambda spark, folder: jobs.order_documents(spark, folder).selectExpr("* EXCEPT (lines)", "inline(lines)"),
        order_documents_sql.ORDER_DOCUMENT_LINES,
    ),
    "recommend_products": (jobs.recommend_products, recommendations_sql.RECOMMEND_PRODUCTS_2018),
    "offer_uplift": (jobs.offer_uplift, analytics_sql.OFFER_UPLIFT),
    "referential_integrity_audit": (jobs.referential_integrity_audit, quality_sql.REFERENTIAL_INTEGRITY_AUDIT),
    "duplicate_key_report": (jobs.duplicate_key_report, quality_sql.DUPLICATE_KEY_REPORT),
    "calendar_drop_audit": (jobs.calendar_drop_audit, quality_sql.CALENDAR_DROP_AUDIT),
    "line_total_reconciliation": (jobs.line_total_reconciliation, quality_sql.LINE_TOTAL_RECONCILIATION),
    "special_offer_compliance": (jobs.special_offer_compliance, quality_sql.SPECIAL_OFFER_COMPLIANCE),
    "ship_date_anomalies": (jobs.ship_date_anomalies, quality_sql.SHIP_DATE_ANOMALIES),
    "orders_without_sales_person": (jobs.orders_without_sales_person, quality_sql.ORDERS_WITHOUT_SALES_PERSON),
    "customers_without_person": (jobs.customers_without_person, quality_sql.CUSTOMERS_WITHOUT_PERSON),
    "person_data_quality": (jobs.person_data_quality, quality_sql.PERSON_DATA_QUALITY),
    "territory_code_audit": (jobs.territory_code_audit, quality_sql.TERRITORY_CODE_AUDIT),
    "late_arrival_profile": (jobs.late_arrival_profile, quality_sql.LATE_ARRIVAL_PROFILE),
    "quarantine_order_headers": (jobs.quarantine_order_headers, quality_sql.QUARANTINE_ORDER_HEADERS),
    "quarantine_order_lines": (jobs.quarantine_order_lines, quality_sql.QUARANTINE_ORDER_LINES),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, sources_dir, name):
    job, sql = CASES[name]
    df = job(spark, sources_dir)
    expected = duck.execute(sql)
    expected_columns = [d[0] for d in expected.description]
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_duck, odd_dir, name):
    job, sql = CASES[name]
    df = job(spark, odd_dir)
    expected = odd_duck.execute(sql)
    assert df.columns == [d[0] for d in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def test_sales_by_order_on_hand_worked_rows(spark):
    # Made-up fact rows: order 2 has two lines; order 3's territory and order 4's channel are unknown.
    fact = spark.createDataFrame(
        [(2, 1, 20140301, True, 7, "10.5"), (1, 1, 20131231, False, 7, "3"), (2, 2, 20140301, True, 7, "0.25"),
         (3, 1, 20140301, True, 9, "1"), (4, 1, 20140301, None, 7, "1")],
        "sales_order_id long, line_item long, date_key int, online_order_flag boolean, territory_id int, total string",
    ).withColumn("line_total", F.col("total").cast("decimal(38,6)"))
    channel = spark.createDataFrame([(True, "Online"), (False, "Reseller")], "online_order_flag boolean, channel string")
    territory = spark.createDataFrame([(7, "Germany")], "territory_id int, sales_country string")
    rows = reports.sales_by_order(fact, calendar.dim_calendar(spark), channel, territory).collect()
    got = [(r.sales_order_id, r.year, r.month, r.sales_country, r.channel, r.line_item_cnt, float(r.total_sales)) for r in rows]
    assert got == [(1, 2013, 12, "Germany", "Reseller", 1, 3.0), (2, 2014, 3, "Germany", "Online", 2, 10.75)]
