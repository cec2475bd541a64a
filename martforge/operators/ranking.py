"""Exact global ranks without funnelling all rows through one task.

A window with no partition key sorts the whole table in a single task. Instead,
values are first reduced to distinct values with their multiplicity (a partial
aggregate, so a value held by a third of all rows becomes one row), spread over
range partitions, and checkpointed so the partition assignment is fixed. Each
range partition then counts locally, and the per-partition totals (one row per
partition) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import ensure_checkpoint_dir


def totals_below(
    rows: DataFrame, column: str, measures: dict[str, str], partitions: int | None = None
) -> DataFrame:
    """Adds to each row the sums of `measures` over all rows with a smaller `column`.

    rows: one row per value of column. measures maps each column to sum to the name of its
    running sum. Sums keep Spark's type for sums, so those of decimals are exact.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        rows.repartitionByRange(partitions, column)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before = Window.partitionBy("_pid").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.sum(m).over(before).alias(f"_local_{m}") for m in measures])
    # One row per range partition: a bounded table, so a single-task window is fine.
    totals = ranged.groupBy("_pid").agg(*[F.sum(m).alias(f"_total_{m}") for m in measures])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.sum(f"_total_{m}").over(earlier).alias(f"_offset_{m}") for m in measures])
    zero = F.lit(0)
    return local.join(F.broadcast(offsets), "_pid").select(
        *rows.columns,
        *[
            (F.coalesce(f"_offset_{m}", zero) + F.coalesce(f"_local_{m}", zero)).alias(name)
            for m, name in measures.items()
        ],
    )


def value_rank_counts(values: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """For each distinct value of `column`: how many rows hold it (`n_equal`)
    and how many rows hold a strictly smaller value (`n_below`).

    NULL values are ignored.
    """
    counts = (
        values.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_equal"))
    )
    return totals_below(counts, column, {"n_equal": "n_below"}, partitions)


def number_within_groups(
    df: DataFrame, group: str, order_col: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Adds `out` = 1..n within each group by ascending order_col, for groups too
    large for one task.

    Rows are range-partitioned on (group, order_col), so one huge group spreads
    over many partitions, and checkpointed to fix that assignment. Each task
    numbers its slice of a group locally; the per-(group, partition) row counts,
    a table bounded by groups x partitions, give each slice its offset.
    order_col must be unique within a group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(partitions, group, order_col)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(group, "_pid").orderBy(order_col))
    )
    slices = ranged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(group, "_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return local.join(offsets, [group, "_pid"]).select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out)
    )
