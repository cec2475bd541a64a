"""Reports on how customers spend over time and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.ranking import totals_below
from martforge.session import ensure_checkpoint_dir

AMOUNT = "decimal(29,4)"


def customer_sales_concentration(history: DataFrame) -> DataFrame:
    """Customers ranked by net spend, with the share of all sales that they and all above them hold.

    Equal spenders share rank and share. Customers are first reduced to one row per amount,
    whose running sums are exact and taken over range partitions (see ranking). The share is
    NULL when nobody's spend counts.
    """
    ensure_checkpoint_dir(history.sparkSession)
    spend = history.select("customer_id", "net_spend").checkpoint(eager=True)
    everyone = spend.agg(F.count(F.lit(1)).alias("customers"), F.sum("net_spend").alias("total")).first()
    amounts = spend.groupBy("net_spend").agg(F.count(F.lit(1)).alias("equal"), F.sum("net_spend").alias("spent"))
    below = totals_below(amounts, "net_spend", {"equal": "customers_below", "spent": "spent_below"})
    total = F.lit(everyone["total"]).cast("decimal(38,4)")
    ranks = below.select(
        "net_spend",
        (F.lit(everyone["customers"]) - F.col("customers_below") - F.col("equal") + 1).cast("bigint").alias("spend_rank"),
        F.when(total != 0, (total - F.col("spent_below")).cast("double") / total.cast("double")).alias("cumulative_share"),
    )
    return spend.join(ranks, "net_spend").select("customer_id", "net_spend", "spend_rank", "cumulative_share")


def customer_cohort_retention(summary: DataFrame) -> DataFrame:
    """How many customers of each first-order month ordered again in each later month, and for how much.

    Orders are reduced to one row per customer and month before anything is compared, so the
    windows see at most one row per month of history.
    """
    month = F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month")
    monthly = summary.groupBy("customer_id", month.alias("month")).agg(F.sum("total_amount").alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast(AMOUNT).alias("net_sales"),
        )
    )
    # Every customer of a cohort orders in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", "net_sales",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )
