"""Sales of each month as they were known at its close, against what is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import net_amount
from martforge.operators.facts import calendar_match

AMOUNT = "decimal(29,4)"
# Stands for "now": later than any change.
OPEN_END = "9999-12-31 00:00:00"


def with_superseded_at(feed: DataFrame, key: str, version: str, changed: str = "modified_date") -> DataFrame:
    """Each version of a key once, with `superseded_at`, when the first higher version arrived.

    At a moment t the version in force is the one with changed < t that no higher version
    arrived before t has replaced. Exact repeats are dropped before any row moves.
    """
    others = [F.first(c).alias(c) for c in feed.columns if c not in (key, version)]
    later = Window.partitionBy(key).orderBy(version).rowsBetween(1, Window.unboundedFollowing)
    return feed.groupBy(key, version).agg(*others).withColumn("superseded_at", F.min(changed).over(later))


def month_close_restatement(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Orders and net sales per order month: known at the month's close, known now, and the difference.

    Every header version is cut at up to two moments, the close of its own order month and
    now, and meets the line versions in force then. So one join serves all months.
    """
    orders = with_superseded_at(
        header.select("sales_order_id", "revision_number", "order_date", "modified_date"), "sales_order_id", "revision_number"
    )
    close = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    in_force = lambda at: (F.col("modified_date") < at) & (F.col("superseded_at").isNull() | (F.col("superseded_at") >= at))
    cut = (
        orders.where(calendar_match(F.col("order_date")))
        .select("*", F.explode(F.array(close, F.lit(OPEN_END).cast("timestamp_ntz"))).alias("cut"))
        .where(in_force(F.col("cut")))
        .select("sales_order_id", "cut", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
    )
    amount = net_amount(F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"))
    lines = with_superseded_at(
        detail.select("sales_order_detail_id", "modified_date", "sales_order_id", amount.alias("amount")),
        "sales_order_detail_id", "modified_date",
    )
    known = lines.join(cut, "sales_order_id").where(in_force(F.col("cut")))
    now = F.col("cut") == F.lit(OPEN_END).cast("timestamp_ntz")
    per_order = known.groupBy("sales_order_id", "year", "month", now.alias("now")).agg(F.sum("amount").alias("amount"))

    def total(of_now: bool) -> F.Column:
        amounts = F.sum(F.when(F.col("now") == of_now, F.col("amount")))
        return F.coalesce(amounts, F.lit(0)).cast(AMOUNT)

    months = per_order.groupBy("year", "month").agg(
        F.count(F.when(~F.col("now"), 1)).alias("orders_at_close"),
        F.count(F.when(F.col("now"), 1)).alias("orders_now"),
        total(False).alias("sales_at_close"),
        total(True).alias("sales_now"),
    )
    return months.withColumn("restated", (F.col("sales_now") - F.col("sales_at_close")).cast("decimal(30,4)"))
