"""Loading the operational source tables.

Each source is one Parquet dataset named after the table inside a source folder.
Reads are lazy: Spark prunes columns and pushes filters into the scan when a job
uses the returned DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES: tuple[str, ...] = (
    "sales_order_header",
    "sales_order_detail",
    "product",
    "product_subcategory",
    "product_category",
    "sales_customer",
    "person",
    "retail_store",
    "sales_person",
    "sales_territory",
    "special_offer",
    "ship_method",
)


def table_path(folder: str, name: str) -> str:
    """Path of a source table in a local folder: either name.parquet or a name/ directory."""
    single = os.path.join(folder, f"{name}.parquet")
    return single if os.path.exists(single) else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table's name.parquet, or else its name/ directory, in any file system that Spark reads."""
    path = f"{folder.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(f"{path}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(path)


def read_sources(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named source tables of a folder."""
    return {name: read_table(spark, folder, name) for name in names}
