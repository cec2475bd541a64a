"""The customer dimension's history over the mart's loads.

Each load adds one folder, valid_from=<day>, with the customers that are new or differ from
their version before. Earlier folders are never touched, so past versions stay as they were.
When a version ended, and its number, follow from the versions after and before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.plans.storage import path_exists, write_dataset

VALUES = ("person_type", "sold_to_id", "sold_to_name", "store_flag")
STORED = (
    "customer_id bigint, person_type string, sold_to_id bigint, sold_to_name string, store_flag int, valid_from date"
)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path)


def add_load(customers: DataFrame, path: str, day: dt.date) -> None:
    """Extend the history at path with the customer dimension as loaded on day.

    Loads come in order of their days. The newest may be applied again, which changes nothing;
    an older one is refused. Customers that a load lacks keep their version.
    """
    spark = customers.sparkSession
    loaded = customers.select("customer_id", F.struct(*VALUES).alias("loaded"))
    if path_exists(spark, path):
        history = _stored(spark, path)
        if not history.where(F.col("valid_from") > F.lit(day)).isEmpty():
            raise ValueError(f"{path} already holds loads later than {day}")
        newest = (
            history.where(F.col("valid_from") < F.lit(day))
            .groupBy("customer_id")
            .agg(F.max_by(F.struct(*VALUES), "valid_from").alias("known"))
        )
        loaded = loaded.join(newest, "customer_id", "left").where("NOT (loaded <=> known)")
    write_dataset(loaded.select("customer_id", "loaded.*"), f"{path}/valid_from={day.isoformat()}")


def customer_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every customer, with the days between which it was valid."""
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(in_order)
    return _stored(spark, path).select(
        "customer_id", F.row_number().over(in_order).alias("version"), *VALUES, "valid_from",
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
    )
