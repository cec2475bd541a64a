"""Line-grain sales fact and its order-grain summary.

One lazy plan serves all orders: lines are reduced to their current version by
line id, numbered within slices of their order, and joined to the current orders.
A slice covers a fixed range of line ids, so an order of any size is numbered by
several tasks; only orders with several slices need the row counts of the earlier
ones. The columns of an order are joined to its slices first, and these to the lines
where they are numbered, so each line is shuffled once.

The calendar match is a range-and-midnight predicate on the order date: the
calendar is a gap-free day spine, so an inner join with it keeps exactly the
orders whose date is midnight of a day in [start, end]. The predicate needs no
join and gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import date_key, days_between, is_midnight, net_amount, to_money, uplift_amount
from martforge.operators.calendar import DEFAULT_START, DEFAULT_YEARS, _as_date, calendar_end
from martforge.operators.dimensions import UNKNOWN_SALES_PERSON_ID
from martforge.operators.versions import current_order_headers, current_order_lines

FACT_COLUMNS = [
    "sales_order_id", "line_item", "date_key", "online_order_flag", "customer_id",
    "sales_person_id", "territory_id", "ship_method_id", "product_id", "special_offer_id",
    "days_to_ship", "order_qty", "unit_price", "unit_price_discount", "sub_total", "line_total",
]

ORDER_KEYS = [
    "sales_order_id", "date_key", "online_order_flag", "customer_id", "sales_person_id",
    "territory_id", "ship_method_id",
]

SUMMARY_COLUMNS = ORDER_KEYS + ["line_item_cnt", "total_amount"]

FACT_SCHEMA = (
    "sales_order_id bigint, line_item bigint, date_key int, online_order_flag boolean, customer_id bigint, "
    "sales_person_id bigint, territory_id int, ship_method_id int, product_id bigint, special_offer_id int, "
    "days_to_ship int, order_qty int, unit_price decimal(19,4), unit_price_discount decimal(5,4), "
    "sub_total decimal(19,4), line_total decimal(38,6)"
)

SUMMARY_SCHEMA = (
    "sales_order_id bigint, date_key int, online_order_flag boolean, customer_id bigint, sales_person_id bigint, "
    "territory_id int, ship_method_id int, line_item_cnt bigint, total_amount decimal(29,4)"
)

# Line ids that one slice of an order covers, and so the most lines that a task numbers at once.
SLICE_LINE_IDS = 1_000_000


def number_order_lines(
    lines: DataFrame, slice_line_ids: int = SLICE_LINE_IDS, orders: DataFrame | None = None
) -> DataFrame:
    """Adds line_item, 1..n within each order by ascending sales_order_detail_id.

    With `orders`, one row per sales_order_id, only their lines are kept, and get their columns.
    """
    sliced = lines.withColumn("_slice", F.floor(F.col("sales_order_detail_id") / slice_line_ids))
    within = Window.partitionBy("sales_order_id", "_slice").orderBy("sales_order_detail_id")
    earlier = Window.partitionBy("_order").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced.groupBy(F.col("sales_order_id").alias("_order"), F.col("_slice").alias("_part"))
        .agg(F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.sum("_lines").over(earlier))
        .drop("_lines")
    )
    if orders is None:
        before = before.where("_before > 0")
    else:
        before = before.join(orders.withColumnRenamed("sales_order_id", "_order"), "_order")
    same = (F.col("sales_order_id") == F.col("_order")) & (F.col("_slice") == F.col("_part"))
    numbered = sliced.withColumn("_number", F.row_number().over(within)).join(before, same, "left" if orders is None else "inner")
    line_item = (F.col("_number") + F.coalesce("_before", F.lit(0))).cast("bigint")
    return numbered.withColumn("line_item", line_item).drop("_slice", "_number", "_order", "_part", "_before")


def calendar_match(
    order_date: F.Column,
    start: dt.date | str = DEFAULT_START,
    years: int = DEFAULT_YEARS,
    match_day: bool = False,
) -> F.Column:
    """True when an order date matches a day of the calendar [start, start + years).

    Without match_day the timestamp must be exactly midnight of a calendar day;
    with match_day any time of day matches by its date.
    """
    first = _as_date(start)
    last = calendar_end(first, years)
    # Literals are built from text, so no time zone enters the comparison.
    lo = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    in_range = (order_date >= lo) & (order_date < hi)
    return in_range if match_day else in_range & is_midnight(order_date)


def _order_attributes(orders: DataFrame, start, years: int, match_day: bool) -> DataFrame:
    """Current orders that match the calendar, with the fact's order columns."""
    return orders.where(calendar_match(F.col("order_date"), start, years, match_day)).select(
        "sales_order_id",
        date_key(F.col("order_date")).alias("date_key"),
        "online_order_flag",
        "customer_id",
        F.coalesce(F.col("sales_person_id"), F.lit(UNKNOWN_SALES_PERSON_ID).cast("bigint")).alias(
            "sales_person_id"
        ),
        "territory_id",
        "ship_method_id",
        days_between(F.col("order_date"), F.col("ship_date")).alias("days_to_ship"),
    )


_LINE_FIELDS = [
    "sales_order_id", "sales_order_detail_id", "product_id", "special_offer_id",
    "order_qty", "unit_price", "unit_price_discount", "line_total",
]


def _fact_columns(numbered: DataFrame, subtotal: str, money_line_total: bool) -> DataFrame:
    if subtotal not in ("net", "uplift"):
        raise ValueError(f"subtotal must be 'net' or 'uplift', got {subtotal!r}")
    qty, price, disc = F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount")
    sub_total = net_amount(qty, price, disc) if subtotal == "net" else uplift_amount(qty, price, disc)
    line_total = to_money(F.col("line_total")) if money_line_total else F.col("line_total")
    return numbered.select(*FACT_COLUMNS[:14], sub_total.alias("sub_total"), line_total.alias("line_total"))


def fact_sales_from_current(
    orders: DataFrame,
    lines: DataFrame,
    start: dt.date | str = DEFAULT_START,
    years: int = DEFAULT_YEARS,
    subtotal: str = "net",
    money_line_total: bool = False,
    match_day: bool = False,
    slice_line_ids: int = SLICE_LINE_IDS,
) -> DataFrame:
    """Line fact from current order headers and current order lines.

    subtotal: 'net' (qty x price x (1 - discount)) or 'uplift' (1 + discount).
    money_line_total rounds the source line total to money. match_day keeps
    orders placed at any time of day.
    """
    h = _order_attributes(orders, start, years, match_day)
    numbered = number_order_lines(lines.select(*_LINE_FIELDS), slice_line_ids, h)
    return _fact_columns(numbered, subtotal, money_line_total)


def fact_sales(
    header: DataFrame,
    detail: DataFrame,
    start: dt.date | str = DEFAULT_START,
    years: int = DEFAULT_YEARS,
    subtotal: str = "net",
    money_line_total: bool = False,
    match_day: bool = False,
    slice_line_ids: int = SLICE_LINE_IDS,
) -> DataFrame:
    """Line fact from the raw header and line feeds; see fact_sales_from_current."""
    return fact_sales_from_current(
        current_order_headers(header),
        current_order_lines(detail),
        start,
        years,
        subtotal,
        money_line_total,
        match_day,
        slice_line_ids,
    )


def fact_sales_uplift(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Alternative rule set: four-year calendar, subtotal adding the discount,
    line total rounded to money."""
    return fact_sales(header, detail, years=4, subtotal="uplift", money_line_total=True)


def fact_sales_match_day(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Line fact that matches orders to the calendar by date, any time of day."""
    return fact_sales(header, detail, match_day=True)


def fact_sales_summary(fact: DataFrame) -> DataFrame:
    """One row per order: its keys, highest line number and total subtotal.

    Lines of an order lie together in the fact, so most are added up before the shuffle.
    """
    return fact.groupBy(*ORDER_KEYS).agg(
        F.max("line_item").cast("bigint").alias("line_item_cnt"),
        F.sum("sub_total").alias("total_amount"),
    )
