"""Validating change-feed rows before staging, with a quarantine for rule breakers.

Every row is checked against all rules in one pass (see quality), and the
checked rows are written once, partitioned by outcome:

    target/checked_<name>/outcome=clean/        rows that break no rule
    target/checked_<name>/outcome=quarantined/  rows with the rules they break

The clean partition is the staging input for the mart. The quarantine table
lists each (row version, rule) once, with the row's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.plans.storage import read_dataset, write_dataset


def _write_checked(checked: DataFrame, target: str, name: str) -> str:
    path = f"{target.rstrip('/')}/checked_{name}"
    outcome = F.when(F.size("rules") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    write_dataset(checked.withColumn("outcome", outcome), path, partition_by=["outcome"])
    return path


def _quarantine(spark: SparkSession, checked_path: str, target: str, name: str, keys: list[str]) -> DataFrame:
    checked = read_dataset(spark, checked_path).where(F.col("outcome") == "quarantined")
    exploded = checked.select("*", F.explode("rules").alias("rule")).drop("rules", "outcome")
    path = f"{target.rstrip('/')}/quarantine_{name}"
    write_dataset(exploded.dropDuplicates([*keys, "rule"]), path)
    return read_dataset(spark, path).select(*keys, "rule")


def read_clean(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Rows of a checked feed that broke no rule, with their original columns."""
    checked = read_dataset(spark, f"{target.rstrip('/')}/checked_{name}")
    return checked.where(F.col("outcome") == "clean").drop("rules", "outcome")


def quarantine_order_headers(
    spark: SparkSession,
    header: DataFrame,
    customer: DataFrame,
    territory: DataFrame,
    ship_method: DataFrame,
    target: str,
) -> DataFrame:
    """Check every header row; returns (sales_order_id, revision_number, rule) per broken rule."""
    checked = quality.header_rule_violations(header, customer, territory, ship_method)
    path = _write_checked(checked, target, "order_headers")
    return _quarantine(spark, path, target, "order_headers", ["sales_order_id", "revision_number"])


def quarantine_order_lines(
    spark: SparkSession,
    detail: DataFrame,
    header: DataFrame,
    product: DataFrame,
    offer: DataFrame,
    target: str,
) -> DataFrame:
    """Check every line row; returns (sales_order_detail_id, modified_date, rule) per broken rule."""
    checked = quality.line_rule_violations(detail, header, product, offer)
    path = _write_checked(checked, target, "order_lines")
    return _quarantine(spark, path, target, "order_lines", ["sales_order_detail_id", "modified_date"])
