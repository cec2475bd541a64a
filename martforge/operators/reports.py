"""Reports served from the star: the order report, monthly order counts and the
product listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PRODUCT_SOURCE_COLUMNS = [
    "product_id", "name", "product_number", "color", "list_price", "subcategory_id",
    "sell_start_date", "sell_end_date", "modified_date",
]

SALES_BY_ORDER_COLUMNS = [
    "sales_order_id", "year", "qtr", "quarter", "date", "month", "month_name", "sales_country",
    "channel", "line_item_cnt", "total_sales",
]


def sales_by_order(
    fact: DataFrame, calendar: DataFrame, channel: DataFrame, territory: DataFrame
) -> DataFrame:
    """One row per order with date parts, country, channel, line count and total
    line amount, sorted by order id.

    Lines whose channel flag is NULL or whose territory is NULL or unknown drop out
    at the inner joins. Every grouping attribute is a property of the order, so the
    fact is first reduced to one row per order (on its existing order-id
    partitioning) and only then joined to the three small dimensions: the
    generated calendar (bounded by its year count), the channel (at most three
    rows) and the territory.
    """
    per_order = fact.groupBy("sales_order_id", "date_key", "online_order_flag", "territory_id").agg(
        F.max("line_item").cast("bigint").alias("line_item_cnt"),
        F.sum("line_total").alias("total_sales"),
    )
    cal = F.broadcast(
        calendar.select("date_key", "year", "qtr", "quarter", "date", "month", "month_name")
    )
    ch = F.broadcast(channel.select("online_order_flag", "channel"))
    ter = territory.select("territory_id", "sales_country")
    joined = per_order.join(cal, "date_key").join(ch, "online_order_flag").join(ter, "territory_id")
    return joined.select(*SALES_BY_ORDER_COLUMNS).orderBy("sales_order_id")


def orders_per_month(header: DataFrame, year: int) -> DataFrame:
    """Orders per month of one year, by the order date of each order's latest revision.

    The latest revision's date is taken with max_by in a hash aggregate with a
    map-side partial step, so repeated rows collapse before the shuffle. Months
    without orders are absent; rows come in no particular order.
    """
    current = header.groupBy("sales_order_id").agg(
        F.max_by("order_date", "revision_number").alias("order_date")
    )
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    in_year = current.where((F.col("order_date") >= lo) & (F.col("order_date") < hi))
    return in_year.groupBy(F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_cnt")
    )


def product_category_listing(product: DataFrame, category: DataFrame) -> DataFrame:
    """Every product with the category whose id equals the product's id.

    The listing pairs product id with category id; on most data nothing matches
    and the category fields stay NULL. Use product_category_listing_by_category
    for the category reached through the subcategory.
    """
    cat = (
        category.select(F.col("category_id").alias("category_key"), F.col("name").alias("category_name"))
    )
    p = product.select(*PRODUCT_SOURCE_COLUMNS)
    joined = p.join(cat, p["product_id"] == cat["category_key"], "left")
    return joined.select(
        F.col("product_id").alias("product_key"),
        F.col("category_key").cast("int").alias("category_key"),
        "category_name",
        *PRODUCT_SOURCE_COLUMNS,
    )


def product_category_listing_by_category(
    product: DataFrame, subcategory: DataFrame, category: DataFrame
) -> DataFrame:
    """Every product with the category reached through its subcategory."""
    sub = (
        subcategory.select(
            F.col("subcategory_id").alias("sub_id"), F.col("category_id").alias("sub_category_id")
        )
    )
    cat = (
        category.select(F.col("category_id").alias("category_key"), F.col("name").alias("category_name"))
    )
    p = product.select(*PRODUCT_SOURCE_COLUMNS)
    joined = p.join(sub, p["subcategory_id"] == sub["sub_id"], "left").join(
        cat, F.col("sub_category_id") == cat["category_key"], "left"
    )
    return joined.select(
        F.col("product_id").alias("product_key"),
        "category_key",
        "category_name",
        *PRODUCT_SOURCE_COLUMNS,
    )


def open_order_backlog(current: DataFrame, days: DataFrame) -> DataFrame:
    """Orders placed, shipped, open and overdue on every day of `days` (column date).

    current: one row per order. Rejected and cancelled orders are left out. An order is
    open from its order date until the day before it ships, and overdue on those of these
    days that come after its due date. Each order adds a few dated changes, which are
    summed per day before the running totals, so the window holds one row per day.
    """
    orders = current.where("coalesce(status, 0) NOT IN (3, 6)").selectExpr(
        "to_date(order_date) AS placed", "to_date(ship_date) AS shipped", "date_add(to_date(due_date), 1) AS late"
    )
    # greatest() skips NULLs, but an order without a due date is never overdue.
    orders = orders.withColumn("late", F.when(F.col("placed").isNotNull() & F.col("late").isNotNull(), F.greatest("placed", "late")))

    def change(date: str, column: str, amount: int) -> str:
        amounts = [f"{amount if c == column else 0} AS {c}" for c in names]
        return f"struct({date} AS date, {', '.join(amounts)})"

    names = ["placed", "shipped", "open", "overdue"]
    all_changes = [
        change("placed", "placed", 1),
        change("shipped", "shipped", 1),
        change("if(shipped <= placed, NULL, placed)", "open", 1),
        change("if(shipped > placed, shipped, NULL)", "open", -1),
        change("if(shipped <= late, NULL, late)", "overdue", 1),
        change("if(shipped > late, shipped, NULL)", "overdue", -1),
    ]
    changes = orders.selectExpr(f"inline(array({', '.join(all_changes)}))")
    daily = changes.where("date IS NOT NULL").groupBy("date").agg(*[F.sum(c).alias(c) for c in names])
    every = daily.join(days.select("date", F.lit(True).alias("wanted")), "date", "full")
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return every.select(
        "date",
        count(F.col("placed")).alias("placed_orders"),
        count(F.col("shipped")).alias("shipped_orders"),
        count(F.sum("open").over(so_far)).alias("open_orders"),
        count(F.sum("overdue").over(so_far)).alias("overdue_orders"),
        "wanted",
    ).where("wanted").drop("wanted")
