"""Erasing people from a stored mart, for good.

The ids of erased people are kept beside the mart, in root/erased_people. Every build and
every staged copy under that root applies the list, so no later build brings the data back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.redaction import without_people
from martforge.plans.storage import is_complete


def _list_path(root: str) -> str:
    return f"{root.rstrip('/')}/erased_people"


def erased_people(spark: SparkSession, root: str) -> DataFrame | None:
    """Distinct ids (erased_id) of the people erased from the mart at root, or None without a list."""
    if not is_complete(spark, _list_path(root)):
        return None
    return spark.read.schema("erased_id bigint").parquet(_list_path(root)).distinct()


def request_erasure(people: DataFrame, root: str) -> None:
    """Add the person_id values of people to the list of the mart at root."""
    spark = people.sparkSession
    requested = people.select(F.col("person_id").cast("bigint").alias("erased_id")).where("erased_id IS NOT NULL").distinct()
    known = erased_people(spark, root)
    if known is not None:
        requested = requested.join(known, "erased_id", "left_anti")
    requested.write.mode("append").parquet(_list_path(root))


def permitted_sources(spark: SparkSession, sources: Mapping[str, DataFrame], root: str) -> Mapping[str, DataFrame]:
    """The source tables as a mart at root may store them."""
    people = erased_people(spark, root)
    return sources if people is None else without_people(sources, people)
