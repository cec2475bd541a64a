"""Writing and reading mart datasets as Parquet folders.

A dataset is written in replace mode: Spark removes the old files when the job
starts and commits the new ones when it ends, so a reader never sees old and new
rows mixed. Spark marks a committed write with a `_SUCCESS` file; a folder
without it is an interrupted write, and the helpers here treat it as incomplete.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martforge.session import scratch_path


# Stored tables are read more than once and stay, so a smaller file is worth some time to write it.
COMPRESSION = "zstd"


class IncompleteDatasetError(RuntimeError):
    """Raised when reading a dataset whose last write did not commit."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists (checked through Spark's file listing, no job)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the dataset folder holds a committed write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the dataset at path with df."""
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text(spark: SparkSession, line: str, path: str) -> None:
    """Replace the dataset at path with one line of text."""
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed dataset; refuse a folder left by an interrupted write."""
    if not is_complete(spark, path):
        raise IncompleteDatasetError(f"no committed dataset at {path}")
    return spark.read.parquet(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """df written to a new folder under the shared one and read from there, so that no later pass recomputes it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_rows(spark: SparkSession, path: str) -> int:
    """Rows in a committed dataset (answered from Parquet footers)."""
    return read_dataset(spark, path).count()
