"""Serving reports from a stored build of the mart.

Each build gets a folder of its own, which no later build touches:

    root/builds/<id>/<dataset>        the mart, as build_mart writes it
    root/builds/<id>/reports/<name>   the standing reports
    root/current                      path of the newest complete build

Views point into one build's folder. They are switched to the next build once all of its
datasets are written, so readers never see half of one, nor changes of the sources.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import analytics, reports
from martforge.plans import build
from martforge.plans.erasure import permitted_sources
from martforge.plans.storage import read_dataset, write_dataset, write_text

View = Callable[[str], DataFrame]


@dataclass(frozen=True)
class StandingReport:
    """A report made from the mart's views alone, and the column whose sum controls it."""

    make: Callable[[View], DataFrame]
    control: str


REPORTS: dict[str, StandingReport] = {
    "sales_by_order": StandingReport(
        lambda view: reports.sales_by_order(
            view("fact_sales"), view("dim_calendar"), view("dim_channel"), view("dim_sales_territory")
        ),
        "total_sales",
    ),
    "sales_by_product_category": StandingReport(
        lambda view: analytics.sales_by_product_category(view("fact_sales"), view("dim_product")), "net_sales"
    ),
    "sales_by_customer_type": StandingReport(
        lambda view: analytics.sales_by_customer_type(view("fact_sales_summary"), view("dim_customer")), "net_sales"
    ),
    "sales_by_sales_person": StandingReport(
        lambda view: analytics.sales_by_sales_person(view("fact_sales_summary"), view("dim_sales_person")), "net_sales"
    ),
    "sales_by_special_offer": StandingReport(
        lambda view: analytics.sales_by_special_offer(view("fact_sales"), view("dim_special_offer")), "net"
    ),
    "ship_method_lead_time": StandingReport(
        lambda view: analytics.ship_method_lead_time(
            view("fact_sales"), view("dim_ship_method").withColumnRenamed("ship_method", "name")
        ),
        "order_cnt",
    ),
}


def publish_build(spark: SparkSession, root: str) -> str:
    """Point the session's views at the newest complete build under root; returns its folder."""
    folder = spark.read.text(f"{root}/current").first()["value"]
    build.publish_views(spark, folder)
    return folder


def write_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write every standing report from the published views; one row per report with its control total."""
    totals = None
    for name, report in REPORTS.items():
        path = f"{folder}/reports/{name}"
        write_dataset(report.make(spark.table), path)
        row = read_dataset(spark, path).agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.col(report.control).cast("decimal(38,6)")).cast("decimal(38,6)").alias("control_total"),
        )
        totals = row if totals is None else totals.unionByName(row)
    return totals


def serve_mart(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Build the mart, switch the views to it and renew the standing reports (see write_reports).

    People on the root's erasure list are left out of the new build; folders of earlier builds
    keep what they hold until they are deleted.
    """
    root = root.rstrip("/")
    folder = f"{root}/builds/{uuid.uuid4().hex}"
    build.build_mart(spark, permitted_sources(spark, sources, root), folder)
    write_text(spark, folder, f"{root}/current")
    return write_reports(spark, publish_build(spark, root))
