"""Blanking the personal data of people whose data must be erased."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.dimensions import dim_customer, dim_sales_person

# Columns of a person's row that name the person.
NAME_COLUMNS = ("title", "first_name", "middle_name", "last_name", "suffix")


def _customers_of(sources: Mapping[str, DataFrame], people: DataFrame) -> DataFrame:
    own = F.col("person_id") == F.col("erased_id")
    return sources["sales_customer"].join(people, own, "left_semi").select(F.col("customer_id").alias("erased_id")).distinct()


def _blank(df: DataFrame, key: str, erased: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """df with NULL in the columns of every row whose key is among the erased ids (distinct)."""
    found = df.join(erased.withColumn("_erased", F.lit(True)), F.col(key) == F.col("erased_id"), "left")
    return found.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in columns else c for c in df.columns])


def without_people(sources: Mapping[str, DataFrame], people: DataFrame) -> dict[str, DataFrame]:
    """The source tables with the names of these people, and the comments on their orders, blanked.

    people has their distinct person ids as erased_id. Names in the mart's dimensions are made
    from these tables, so they become NULL too.
    """
    return {
        **sources,
        "person": _blank(sources["person"], "entity_id", people, NAME_COLUMNS),
        "sales_order_header": _blank(
            sources["sales_order_header"], "customer_id", _customers_of(sources, people), ("comment",)
        ),
    }


def erased_row_counts(sources: Mapping[str, DataFrame], people: DataFrame) -> DataFrame:
    """Per mart dataset that names people, its rows in which without_people leaves a value out."""
    customer = dim_customer(sources["sales_customer"], sources["person"], sources["retail_store"])
    affected = {
        "stg_person": (sources["person"].where(F.coalesce(*NAME_COLUMNS).isNotNull()), "entity_id", people),
        "stg_sales_order_header": (
            sources["sales_order_header"].where("comment IS NOT NULL"), "customer_id", _customers_of(sources, people),
        ),
        "dim_customer": (customer.where("store_flag = 0 AND sold_to_name IS NOT NULL"), "sold_to_id", people),
        "dim_sales_person": (
            dim_sales_person(sources["sales_person"], sources["person"]).where("sales_person IS NOT NULL"),
            "sales_person_id",
            people,
        ),
    }
    counts = None
    for dataset, (rows, key, erased) in affected.items():
        found = rows.join(erased, F.col(key) == F.col("erased_id"), "left_semi")
        count = found.agg(F.lit(dataset).alias("dataset"), F.count(F.lit(1)).alias("erased_rows"))
        counts = count if counts is None else counts.unionByName(count)
    return counts
