"""Ready-to-run jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the source tables (one
Parquet dataset per table), runs one mart dataset, report or audit over the
whole tables and returns the resulting DataFrame. Jobs that write (builds,
merges, streams) work under the session's shared folder (see
martforge.session.shared_dir).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martforge.operators import calendar as cal
from martforge.operators import dimensions as dims
from martforge.operators import (
    analytics,
    approximate,
    change_log,
    customers,
    facts,
    models,
    order_documents as documents,
    quality,
    recommendations,
    reports,
    restatement,
    versions,
)
from martforge.plans import build, incremental, quarantine, serving
from martforge.session import scratch_path
from martforge.sources import contracts, read_sources, read_table

# The year that the monthly order count reports on these tables.
ORDERS_PER_MONTH_YEAR = 2014

# Orders a product pair must share to be reported by the affinity report.
PAIR_MIN_SUPPORT = 20

# Products must still be sold on this day to be recommended.
RECOMMENDED_ON = dt.date(2018, 1, 1)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _fact(spark: SparkSession, folder: str, **options) -> DataFrame:
    return facts.fact_sales(
        _t(spark, folder, "sales_order_header"), _t(spark, folder, "sales_order_detail"), **options
    )


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_sales_summary(_fact(spark, folder))


# Dimensions -----------------------------------------------------------------

def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return cal.dim_calendar(spark)


def _dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_product(
        _t(spark, folder, "product"),
        _t(spark, folder, "product_subcategory"),
        _t(spark, folder, "product_category"),
    )


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension, checked for a unique key and stored as a table."""
    path = f"{scratch_path(spark, 'dimensions')}/dim_product"
    return build.store_unique(_dim_product(spark, folder), "product_key", path)


def dim_product_with_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_product(
        _t(spark, folder, "product"),
        _t(spark, folder, "product_subcategory"),
        _t(spark, folder, "product_category"),
        keep_orphans=True,
    )


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_channel(_t(spark, folder, "sales_order_header"))


def dim_sales_territory(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_sales_territory(_t(spark, folder, "sales_territory"))


def dim_sales_territory_main(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_sales_territory_main(_t(spark, folder, "sales_territory"))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_customer(
        _t(spark, folder, "sales_customer"), _t(spark, folder, "person"), _t(spark, folder, "retail_store")
    )


def dim_customer_skip_null_names(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_customer_skip_null_names(
        _t(spark, folder, "sales_customer"), _t(spark, folder, "person"), _t(spark, folder, "retail_store")
    )


def dim_sales_person(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_sales_person(_t(spark, folder, "sales_person"), _t(spark, folder, "person"))


def dim_special_offer(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_special_offer(_t(spark, folder, "special_offer"))


def dim_ship_method(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_ship_method(_t(spark, folder, "ship_method"))


# Current versions and facts -------------------------------------------------

def current_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_order_headers(_t(spark, folder, "sales_order_header"))


def current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_order_lines(_t(spark, folder, "sales_order_detail"))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder)


def fact_sales_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_sales_uplift(
        _t(spark, folder, "sales_order_header"), _t(spark, folder, "sales_order_detail")
    )


def fact_sales_match_day(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_sales_match_day(
        _t(spark, folder, "sales_order_header"), _t(spark, folder, "sales_order_detail")
    )


def fact_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


# Reports --------------------------------------------------------------------

def sales_by_order(spark: SparkSession, folder: str) -> DataFrame:
    header = _t(spark, folder, "sales_order_header")
    return reports.sales_by_order(
        facts.fact_sales(header, _t(spark, folder, "sales_order_detail")),
        cal.dim_calendar(spark),
        dims.dim_channel(header),
        dims.dim_sales_territory(_t(spark, folder, "sales_territory")),
    )


def orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_per_month(_t(spark, folder, "sales_order_header"), ORDERS_PER_MONTH_YEAR)


def product_category_listing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_category_listing(_t(spark, folder, "product"), _t(spark, folder, "product_category"))


def product_category_listing_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_category_listing_by_category(
        _t(spark, folder, "product"),
        _t(spark, folder, "product_subcategory"),
        _t(spark, folder, "product_category"),
    )


# Analytics over the fact and the order summary -------------------------------

def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_order_history(_summary(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_rfm_scores(analytics.customer_order_history(_summary(spark, folder)))


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_purchase_gaps(_summary(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_pair_affinity(_fact(spark, folder), min_support=PAIR_MIN_SUPPORT)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.basket_size_distribution(_summary(spark, folder))


def weekday_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekday_sales_profile(_summary(spark, folder), cal.dim_calendar(spark))


def weekly_sales_both_week_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekly_sales_both_week_numbers(_summary(spark, folder), cal.dim_calendar(spark))


def store_sales_person_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_sales_person_coverage(
        _t(spark, folder, "retail_store"), _t(spark, folder, "sales_customer"), _summary(spark, folder)
    )


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_vs_returning_customers(_summary(spark, folder))


def daily_sales_zero_filled(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_sales_zero_filled(_summary(spark, folder), cal.dim_calendar(spark))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_active_customers(_summary(spark, folder))


def discount_depth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.discount_depth_by_category(_fact(spark, folder), _dim_product(spark, folder))


def territory_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.territory_year_over_year(_fact(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_per_category(_fact(spark, folder), _dim_product(spark, folder))


def sales_by_country_channel_month(spark: SparkSession, folder: str) -> DataFrame:
    header = _t(spark, folder, "sales_order_header")
    return analytics.sales_by_country_channel_month(
        facts.fact_sales(header, _t(spark, folder, "sales_order_detail")),
        dims.dim_sales_territory(_t(spark, folder, "sales_territory")),
        dims.dim_channel(header),
    )


def sales_by_year_quarter_group(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_year_quarter_group(_fact(spark, folder), _t(spark, folder, "sales_territory"))


def sales_by_product_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_product_category(_fact(spark, folder), _dim_product(spark, folder))


def sales_rollup_product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_rollup_product_hierarchy(_fact(spark, folder), _dim_product(spark, folder))


def sales_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_customer_type(_summary(spark, folder), dim_customer(spark, folder))


def sales_by_sales_person(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_sales_person(_summary(spark, folder), dim_sales_person(spark, folder))


def sales_by_special_offer(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_special_offer(_fact(spark, folder), _t(spark, folder, "special_offer"))


def ship_method_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ship_method_lead_time(_fact(spark, folder), _t(spark, folder, "ship_method"))


def monthly_channel_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_channel_pivot(_fact(spark, folder))


def running_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.running_monthly_revenue(_fact(spark, folder))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return restatement.month_close_restatement(
        _t(spark, folder, "sales_order_header"), _t(spark, folder, "sales_order_detail")
    )


def customer_sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_sales_concentration(customer_order_history(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(_summary(spark, folder))


def offer_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.offer_uplift(_fact(spark, folder), _t(spark, folder, "special_offer"))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    return recommendations.recommend_products(_fact(spark, folder), _t(spark, folder, "product"), RECOMMENDED_ON)


def order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every order as one JSON document, written and read back."""
    made = documents.order_documents(
        _fact(spark, folder),
        current_order_headers(spark, folder),
        dim_product_with_orphans(spark, folder),
        dim_customer(spark, folder),
        dim_sales_person(spark, folder),
        dim_sales_territory(spark, folder),
        dim_special_offer(spark, folder),
        dim_ship_method(spark, folder),
    )
    return documents.write_documents(made, scratch_path(spark, "order-documents"))


# Audits -----------------------------------------------------------------------

def validate_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.validate_source_columns(spark, read_sources(spark, folder))


def referential_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_integrity_audit(read_sources(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(read_sources(spark, folder))


def calendar_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.calendar_drop_audit(_t(spark, folder, "sales_order_header"), _t(spark, folder, "sales_order_detail"))


def line_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.line_total_reconciliation(_t(spark, folder, "sales_order_detail"))


def special_offer_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return quality.special_offer_compliance(
        _t(spark, folder, "sales_order_detail"), _t(spark, folder, "sales_order_header"),
        _t(spark, folder, "special_offer"),
    )


def ship_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ship_date_anomalies(_t(spark, folder, "sales_order_header"))


def orders_without_sales_person(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orders_without_sales_person(_t(spark, folder, "sales_order_header"))


def customers_without_person(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customers_without_person(
        _t(spark, folder, "sales_customer"), _t(spark, folder, "person"), _t(spark, folder, "retail_store")
    )


def person_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.person_data_quality(_t(spark, folder, "person"))


def territory_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.territory_code_audit(_t(spark, folder, "sales_territory"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_profile(_t(spark, folder, "sales_order_header"))


def order_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return change_log.order_change_log(_t(spark, folder, "sales_order_header"), _t(spark, folder, "sales_order_detail"))


# Estimators -------------------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_month(_t(spark, folder, "sales_order_header"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(_summary(spark, folder), _t(spark, folder, "sales_territory"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_top_products(_t(spark, folder, "sales_order_detail"))


def sample_orders_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.sample_orders_by_territory(_t(spark, folder, "sales_order_header"))


# Builds -----------------------------------------------------------------------

def build_mart(spark: SparkSession, folder: str) -> DataFrame:
    return build.build_mart(spark, read_sources(spark, folder), scratch_path(spark, "mart"))


def build_mart_main_variant(spark: SparkSession, folder: str) -> DataFrame:
    return build.build_mart_main_variant(spark, read_sources(spark, folder), scratch_path(spark, "mart-main"))


def stage_source_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return build.stage_source_snapshots(spark, read_sources(spark, folder), scratch_path(spark, "staging"))


def stage_column_subsets(spark: SparkSession, folder: str) -> DataFrame:
    return build.stage_column_subsets(spark, read_sources(spark, folder), scratch_path(spark, "staging"))


def serve_mart_reports(spark: SparkSession, folder: str) -> DataFrame:
    return serving.serve_mart(spark, read_sources(spark, folder), scratch_path(spark, "served-mart"))


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    sources = read_sources(spark, folder)
    target = scratch_path(spark, "mart")
    build.build_mart(spark, sources, target)
    return build.reconcile_row_counts(spark, sources, target)


# Incremental merges -------------------------------------------------------------

def _monthly_order_batches(spark: SparkSession, folder: str, with_headers: bool = True, with_lines: bool = True):
    header = _t(spark, folder, "sales_order_header")
    detail = _t(spark, folder, "sales_order_detail")
    h = dict(incremental.monthly_batches(header)) if with_headers else {}
    d = dict(incremental.monthly_batches(detail)) if with_lines else {}
    return [(m, h.get(m), d.get(m)) for m in sorted(set(h) | set(d))]


def _merged_orders(spark: SparkSession, batches, views=()) -> incremental.OrderStore:
    store = incremental.OrderStore(spark, scratch_path(spark, "order-store"), views)
    incremental.apply_batches(store, batches)
    return store


def upsert_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_orders(spark, _monthly_order_batches(spark, folder, with_lines=False)).read_headers()


def upsert_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_orders(spark, _monthly_order_batches(spark, folder, with_headers=False)).read_lines()


def incremental_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    views = (incremental.FACT, incremental.SUMMARY)
    return _merged_orders(spark, _monthly_order_batches(spark, folder), views).read(incremental.FACT)


# Validation with quarantine ---------------------------------------------------------

def quarantine_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine.quarantine_order_headers(
        spark,
        _t(spark, folder, "sales_order_header"),
        _t(spark, folder, "sales_customer"),
        _t(spark, folder, "sales_territory"),
        _t(spark, folder, "ship_method"),
        scratch_path(spark, "validated"),
    )


def quarantine_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine.quarantine_order_lines(
        spark,
        _t(spark, folder, "sales_order_detail"),
        _t(spark, folder, "sales_order_header"),
        _t(spark, folder, "product"),
        _t(spark, folder, "special_offer"),
        scratch_path(spark, "validated"),
    )


# Models -----------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_segments_kmeans(analytics.customer_order_history(_summary(spark, folder)))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.monthly_sales_forecast(_fact(spark, folder))


def ship_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    fact = _fact(spark, folder)
    return models.ship_delay_model(facts.fact_sales_summary(fact), fact)


def channel_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.channel_propensity_model(
        _t(spark, folder, "sales_order_header"),
        _t(spark, folder, "sales_customer"),
        _t(spark, folder, "person"),
        _t(spark, folder, "retail_store"),
    )


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_lifetime_value(_summary(spark, folder))


# Pricing and quotas -------------------------------------------------------------

def product_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_price_drift(_fact(spark, folder), _t(spark, folder, "product"))


def sales_person_quota_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_person_quota_attainment(_summary(spark, folder), _t(spark, folder, "sales_person"))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed, shipped, open and overdue on every calendar day."""
    current = versions.current_order_headers(_t(spark, folder, "sales_order_header"))
    return reports.open_order_backlog(current, cal.date_spine(spark, cal.DEFAULT_START, cal.DEFAULT_YEARS))
