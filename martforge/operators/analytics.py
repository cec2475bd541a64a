"""Analytical reports over the line fact and the order summary.

Conventions: amounts stay exact decimals; sums of money come back as
decimal(29,4) unless stated; shares and means are doubles. Group-wise work is
written so that no group's size grows with the data: rows are first reduced
with partial aggregates (per customer, per customer and day, per product), and
windows only run over those reduced rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import iso_week_year
from martforge.operators.calendar import DEFAULT_START, DEFAULT_YEARS, calendar_end
from martforge.operators.ranking import value_rank_counts
from martforge.session import ensure_checkpoint_dir

AMOUNT = "decimal(29,4)"

# The day from which customer recency is measured.
RFM_REFERENCE_DAY = dt.date(2018, 1, 1)


def _zero() -> F.Column:
    return F.lit(0).cast(AMOUNT)


def _key_date(date_key: F.Column) -> F.Column:
    return F.to_date(date_key.cast("string"), "yyyyMMdd")


def _key_year(date_key: F.Column) -> F.Column:
    return (date_key / 10000).cast("int")


def _key_month(date_key: F.Column) -> F.Column:
    return ((date_key / 100).cast("int") % 100).cast("int")


def _sum_or_zero(col: F.Column) -> F.Column:
    return F.coalesce(F.sum(col), _zero()).cast(AMOUNT)


# Customers ------------------------------------------------------------------

def customer_order_history(summary: DataFrame) -> DataFrame:
    """Per customer: first and last order day key, orders, net spend and mean order."""
    agg = summary.groupBy("customer_id").agg(
        F.min("date_key").alias("first_order_key"),
        F.max("date_key").alias("last_order_key"),
        F.count(F.lit(1)).alias("order_cnt"),
        _sum_or_zero(F.col("total_amount")).alias("net_spend"),
    )
    return agg.withColumn("avg_order", F.col("net_spend").cast("double") / F.col("order_cnt"))


def customer_rfm_scores(history: DataFrame) -> DataFrame:
    """Recency, frequency and spend scored 1-5 against all customers.

    score = 1 + floor(5 x W / N) with W the number of customers strictly worse on
    the measure. W comes from exact global value ranks (see ranking), so no step
    sorts all customers in one task.
    """
    ensure_checkpoint_dir(history.sparkSession)
    # Checkpointed once, so the three rank passes below do not recompute the fact.
    base = history.select(
        "customer_id",
        F.datediff(F.lit(RFM_REFERENCE_DAY), _key_date(F.col("last_order_key"))).cast("int").alias(
            "recency_days"
        ),
        F.col("order_cnt").alias("frequency"),
        F.col("net_spend").alias("monetary"),
    ).checkpoint(eager=True)
    n = base.count()
    out = base
    # Worse means a larger recency and a smaller frequency or spend.
    for column, score, larger_is_worse in (
        ("recency_days", "r_score", True),
        ("frequency", "f_score", False),
        ("monetary", "m_score", False),
    ):
        ranks = value_rank_counts(base.select(column), column)
        worse = (F.lit(n) - F.col("n_below") - F.col("n_equal")) if larger_is_worse else F.col("n_below")
        scores = ranks.select(
            column, (F.floor(worse * 5 / F.lit(n)) + 1).cast("int").alias(score)
        )
        out = out.join(scores, column, "left")
    return out.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_code"),
    )


def repeat_purchase_gaps(summary: DataFrame) -> DataFrame:
    """Gaps in days between consecutive orders of customers with two or more orders.

    Orders of one customer on one day are collapsed first (their gaps are 0), so
    the window runs over at most one row per customer and order day: a customer
    with a huge number of orders still yields a bounded window partition.
    """
    per_day = summary.groupBy("customer_id", _key_date(F.col("date_key")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders_that_day")
    )
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = per_day.withColumn("gap", F.datediff(F.col("day"), F.lag("day").over(w)))
    per_customer = gaps.groupBy("customer_id").agg(
        F.sum("orders_that_day").alias("order_cnt"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("gap").alias("max_day_gap"),
        F.min("gap").alias("min_day_gap"),
        F.max("orders_that_day").alias("max_same_day"),
    ).where(F.col("order_cnt") >= 2)
    return per_customer.select(
        "customer_id",
        F.col("order_cnt").cast("bigint").alias("order_cnt"),
        (F.col("order_cnt") - 1).cast("bigint").alias("gap_cnt"),
        (F.datediff("last_day", "first_day") / (F.col("order_cnt") - 1)).cast("double").alias("avg_gap_days"),
        F.coalesce(F.col("max_day_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
        F.when(F.col("max_same_day") >= 2, F.lit(0))
        .otherwise(F.col("min_day_gap"))
        .cast("int")
        .alias("min_gap_days"),
    )


def new_vs_returning_customers(summary: DataFrame) -> DataFrame:
    """Per month: new and returning ordering customers and their net sales.

    Orders are reduced to one row per customer and month before the window that
    finds each customer's first month, so window partitions are bounded by the
    number of months.
    """
    per_month = summary.groupBy(
        "customer_id",
        _key_year(F.col("date_key")).alias("year"),
        _key_month(F.col("date_key")).alias("month"),
    ).agg(F.sum("total_amount").alias("sales"))
    first = F.min(F.col("year") * 100 + F.col("month")).over(Window.partitionBy("customer_id"))
    tagged = per_month.withColumn("is_new", (F.col("year") * 100 + F.col("month")) == first)
    return tagged.groupBy("year", "month").agg(
        F.count(F.when(F.col("is_new"), F.lit(1))).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), F.lit(1))).alias("returning_customers"),
        _sum_or_zero(F.when(F.col("is_new"), F.col("sales"))).alias("new_sales"),
        _sum_or_zero(F.when(~F.col("is_new"), F.col("sales"))).alias("returning_sales"),
    )


def monthly_active_customers(summary: DataFrame) -> DataFrame:
    """Exact distinct customers and orders per month and channel flag."""
    return summary.groupBy(
        _key_year(F.col("date_key")).alias("year"),
        _key_month(F.col("date_key")).alias("month"),
        "online_order_flag",
    ).agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("order_cnt"),
    )


def sales_by_customer_type(summary: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Orders, customers and net sales per store flag and person type.

    Orders are first reduced per customer, so the join with the customer
    dimension sees one row per customer however many orders it placed.
    """
    per_customer = summary.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales")
    )
    joined = per_customer.join(
        customer_dim.select("customer_id", "store_flag", "person_type"), "customer_id", "left"
    )
    return joined.groupBy("store_flag", "person_type").agg(
        F.count(F.lit(1)).alias("customer_cnt"),
        F.sum("orders").cast("bigint").alias("order_cnt"),
        F.sum("sales").cast(AMOUNT).alias("net_sales"),
    )


def store_sales_person_coverage(
    store: DataFrame, customer: DataFrame, summary: DataFrame
) -> DataFrame:
    """Per store salesperson (NULL for stores without one): stores, store
    customers, and their orders and net sales."""
    stores = store.select(F.col("entity_id").alias("store_id"), "sales_person_id")
    store_cnt = stores.groupBy("sales_person_id").agg(F.count(F.lit(1)).alias("store_cnt"))
    store_customers = customer.select("customer_id", "store_id").join(stores, "store_id", "inner")
    per_customer = summary.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales")
    )
    cust = store_customers.join(per_customer, "customer_id", "left").groupBy("sales_person_id").agg(
        F.count(F.lit(1)).alias("customer_cnt"),
        F.sum("orders").alias("order_cnt"),
        F.sum("sales").alias("net_sales"),
    )
    joined = store_cnt.join(
        cust.withColumnRenamed("sales_person_id", "sp"),
        store_cnt["sales_person_id"].eqNullSafe(F.col("sp")),
        "left",
    )
    return joined.select(
        "sales_person_id",
        F.col("store_cnt").cast("bigint").alias("store_cnt"),
        F.coalesce(F.col("customer_cnt"), F.lit(0)).cast("bigint").alias("customer_cnt"),
        F.coalesce(F.col("order_cnt"), F.lit(0)).cast("bigint").alias("order_cnt"),
        F.coalesce(F.col("net_sales"), _zero()).cast(AMOUNT).alias("net_sales"),
    )


# Orders and calendar --------------------------------------------------------

def basket_size_distribution(summary: DataFrame) -> DataFrame:
    """Orders per line count, split by channel flag."""
    flag = F.col("online_order_flag")
    return summary.groupBy("line_item_cnt").agg(
        F.count(F.when(flag, F.lit(1))).alias("online_orders"),
        F.count(F.when(~flag, F.lit(1))).alias("retail_orders"),
        F.count(F.when(flag.isNull(), F.lit(1))).alias("unknown_orders"),
        F.count(F.lit(1)).alias("all_orders"),
    )


def weekday_sales_profile(summary: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders, net sales and active days per weekday (1 Sunday .. 7 Saturday)."""
    cal = F.broadcast(calendar.select("date_key", "day_of_week", "day_name"))
    return summary.join(cal, "date_key").groupBy("day_of_week", "day_name").agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.sum("total_amount").cast(AMOUNT).alias("net_sales"),
        F.countDistinct("date_key").alias("active_days"),
    )


def weekly_sales_both_week_numbers(summary: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net sales per week under Sunday-first calendar weeks and under ISO weeks."""
    per_day = summary.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales")
    )
    cal = F.broadcast(
        calendar.select(
            "date_key", "year", "week_of_year", "iso_week", iso_week_year(F.col("date")).alias("iso_year")
        )
    )
    days = per_day.join(cal, "date_key")
    # Each day counts once under each numbering: two rows per day, one aggregate.
    both = days.select(
        "orders",
        "sales",
        F.explode(
            F.array(
                F.struct(F.lit("sunday").alias("numbering"), F.col("year").alias("week_year"),
                         F.col("week_of_year").alias("week")),
                F.struct(F.lit("iso").alias("numbering"), F.col("iso_year").alias("week_year"),
                         F.col("iso_week").alias("week")),
            )
        ).alias("w"),
    )
    return both.groupBy(
        F.col("w.numbering").alias("numbering"),
        F.col("w.week_year").cast("int").alias("week_year"),
        F.col("w.week").cast("int").alias("week"),
    ).agg(
        F.sum("orders").cast("bigint").alias("order_cnt"),
        F.sum("sales").cast(AMOUNT).alias("net_sales"),
    )


def daily_sales_zero_filled(summary: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar day with its orders and net sales (zero when none) and a
    seven-day trailing mean.

    The trailing window runs over the calendar, whose size is fixed by its year
    count, not by the data.
    """
    per_day = summary.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales")
    )
    days = calendar.select("date", "date_key").join(per_day, "date_key", "left").select(
        "date",
        "date_key",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("order_cnt"),
        F.coalesce(F.col("sales"), _zero()).cast(AMOUNT).alias("net_sales"),
    )
    trailing = Window.orderBy("date").rowsBetween(-6, 0)
    return days.withColumn("avg7_sales", F.avg(F.col("net_sales").cast("double")).over(trailing))


def ship_method_lead_time(fact: DataFrame, ship_method: DataFrame) -> DataFrame:
    """Orders, shipped orders and days to ship per ship method."""
    orders = fact.groupBy("sales_order_id").agg(
        F.first("ship_method_id").alias("ship_method_id"), F.first("days_to_ship").alias("days_to_ship")
    )
    per_method = orders.groupBy("ship_method_id").agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.count("days_to_ship").alias("shipped_cnt"),
        F.avg("days_to_ship").cast("double").alias("avg_days"),
        F.min("days_to_ship").cast("int").alias("min_days"),
        F.max("days_to_ship").cast("int").alias("max_days"),
    )
    names = ship_method.select("ship_method_id", F.col("name").alias("ship_method"))
    return per_method.join(names, "ship_method_id", "left").select(
        "ship_method_id", "ship_method", "order_cnt", "shipped_cnt", "avg_days", "min_days", "max_days"
    )


# Time series ----------------------------------------------------------------

def monthly_channel_pivot(fact: DataFrame) -> DataFrame:
    """Monthly net sales with one column per channel flag value (true, false, NULL)."""
    flag = F.col("online_order_flag")
    return fact.groupBy(
        _key_year(F.col("date_key")).alias("year"), _key_month(F.col("date_key")).alias("month")
    ).agg(
        _sum_or_zero(F.when(flag, F.col("sub_total"))).alias("online_sales"),
        _sum_or_zero(F.when(~flag, F.col("sub_total"))).alias("retail_sales"),
        _sum_or_zero(F.when(flag.isNull(), F.col("sub_total"))).alias("unknown_sales"),
    )


def running_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly net sales with year-to-date and all-time running totals.

    The running windows run over one row per month, a table bounded by the time
    span rather than the data volume.
    """
    months = fact.groupBy(
        _key_year(F.col("date_key")).alias("year"), _key_month(F.col("date_key")).alias("month")
    ).agg(_sum_or_zero(F.col("sub_total")).alias("month_sales"))
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    alltime = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "year",
        "month",
        "month_sales",
        F.sum("month_sales").over(ytd).cast("decimal(38,4)").alias("ytd_sales"),
        F.sum("month_sales").over(alltime).cast("decimal(38,4)").alias("running_sales"),
    )


def territory_year_over_year(fact: DataFrame) -> DataFrame:
    """Net sales per territory and year with the prior year's sales and growth.

    The prior year comes from a lag over one row per territory and year (a
    window bounded by the number of years), taken only when that row is the
    immediately preceding year; the fact is aggregated once, not self-joined.
    """
    yearly = fact.where(F.col("territory_id").isNotNull()).groupBy(
        "territory_id", _key_year(F.col("date_key")).alias("year")
    ).agg(_sum_or_zero(F.col("sub_total")).alias("net_sales"))
    w = Window.partitionBy("territory_id").orderBy("year")
    prev_year, prev_sales = F.lag("year").over(w), F.lag("net_sales").over(w)
    with_prior = yearly.select(
        "territory_id",
        F.col("year").cast("int").alias("year"),
        "net_sales",
        F.when(prev_year == F.col("year") - 1, prev_sales).alias("prior_net_sales"),
    )
    prior_amount = F.col("prior_net_sales")
    return with_prior.select(
        "territory_id",
        "year",
        "net_sales",
        "prior_net_sales",
        F.when(prior_amount.isNull() | (prior_amount == 0), F.lit(None).cast("double"))
        .otherwise(F.col("net_sales").cast("double") / prior_amount.cast("double") - 1)
        .alias("growth"),
    )


# Geography and channel ------------------------------------------------------

def sales_by_country_channel_month(
    fact: DataFrame, territory_dim: DataFrame, channel_dim: DataFrame
) -> DataFrame:
    """Sales by year, month, country label and channel over the lines the order
    report keeps (known channel flag, known territory)."""
    ter = territory_dim.select("territory_id", "sales_country")
    ch = F.broadcast(channel_dim.select("online_order_flag", "channel"))
    joined = fact.join(ch, "online_order_flag").join(ter, "territory_id")
    return joined.groupBy(
        _key_year(F.col("date_key")).alias("year"),
        _key_month(F.col("date_key")).alias("month"),
        "sales_country",
        "channel",
    ).agg(
        F.countDistinct("sales_order_id").alias("order_cnt"),
        F.count(F.lit(1)).alias("line_cnt"),
        F.sum("line_total").cast("decimal(38,6)").alias("total_sales"),
        F.sum("sub_total").cast(AMOUNT).alias("total_sub_total"),
    )


def sales_by_year_quarter_group(fact: DataFrame, territory: DataFrame) -> DataFrame:
    """Net sales per year, quarter and territory sales group (NULL for unknown)."""
    ter = territory.select(F.col("territory_id").alias("t_id"), "sales_group")
    joined = fact.join(ter, fact["territory_id"] == ter["t_id"], "left")
    month = _key_month(F.col("date_key"))
    return joined.groupBy(
        _key_year(F.col("date_key")).alias("year"),
        ((month - 1) / 3 + 1).cast("int").alias("quarter"),
        "sales_group",
    ).agg(
        F.countDistinct("sales_order_id").alias("order_cnt"),
        F.sum("sub_total").cast(AMOUNT).alias("net_sales"),
    )


def sales_by_sales_person(summary: DataFrame, sales_person_dim: DataFrame) -> DataFrame:
    """Orders and net sales per salesperson, the unknown member included."""
    per_person = summary.groupBy("sales_person_id").agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.sum("total_amount").cast(AMOUNT).alias("net_sales"),
        F.count("total_amount").alias("_priced"),
    )
    names = sales_person_dim.select("sales_person_id", "sales_person")
    return per_person.join(names, "sales_person_id", "left").select(
        "sales_person_id",
        "sales_person",
        "order_cnt",
        "net_sales",
        (F.col("net_sales").cast("double") / F.col("_priced")).alias("avg_order"),
    )


# Products and offers --------------------------------------------------------

def _with_product(fact: DataFrame, product_dim: DataFrame, how: str) -> DataFrame:
    prod = (
        product_dim.select(
            F.col("product_id").alias("p_id"), "category_id", "category", "subcategory_id", "subcategory",
            "product_name",
        )
    )
    return fact.join(prod, fact["product_id"] == prod["p_id"], how)


def sales_by_product_category(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Lines, quantity and net sales per category and subcategory; products not
    in the product dimension fall into the NULL bucket."""
    joined = _with_product(fact, product_dim, "left")
    return joined.groupBy("category_id", "subcategory_id").agg(
        F.first("category").alias("category"),
        F.first("subcategory").alias("subcategory"),
        F.count(F.lit(1)).alias("line_cnt"),
        F.sum("order_qty").cast("bigint").alias("total_qty"),
        F.sum("sub_total").cast(AMOUNT).alias("net_sales"),
    ).select("category_id", "category", "subcategory_id", "subcategory", "line_cnt", "total_qty", "net_sales")


def sales_rollup_product_hierarchy(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Net sales per subcategory, per category and in total, in one result.

    Lines are first aggregated per (category, subcategory); the rollup then
    runs over that small table.
    """
    per_sub = _with_product(fact, product_dim, "inner").groupBy("category_id", "subcategory_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sub_total").alias("sales")
    )
    rolled = per_sub.rollup("category_id", "subcategory_id").agg(
        F.grouping_id().alias("_gid"),
        F.sum("lines").cast("bigint").alias("line_cnt"),
        F.sum("sales").cast(AMOUNT).alias("net_sales"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("subcategory"))
        .when(F.col("_gid") == 1, F.lit("category"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "category_id", "subcategory_id", "line_cnt", "net_sales")


def top_products_per_category(fact: DataFrame, product_dim: DataFrame, top: int = 5) -> DataFrame:
    """The best-selling products by net sales within each category, ties kept.

    Sales are aggregated per product first; the rank window then runs over one
    row per product, partitioned by category.
    """
    per_product = _with_product(fact, product_dim, "inner").groupBy(
        "category_id", "category", "product_id", "product_name"
    ).agg(_sum_or_zero(F.col("sub_total")).alias("net_sales"))
    w = Window.partitionBy("category_id").orderBy(F.col("net_sales").desc())
    ranked = per_product.withColumn("sales_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("sales_rank") <= top)


def discount_depth_by_category(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """How often and how deeply each category is discounted."""
    lines = fact.where(F.col("unit_price_discount").isNotNull())
    joined = _with_product(lines, product_dim, "left")
    qty, price, disc = F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount")
    agg = joined.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("line_cnt"),
        F.count(F.when(disc > 0, F.lit(1))).alias("discounted_lines"),
        F.sum(qty.cast("decimal(10,0)") * price).cast(AMOUNT).alias("gross"),
        F.sum(qty.cast("decimal(10,0)") * price * disc).cast("decimal(38,8)").alias("discount_amount"),
    )
    return agg.withColumn(
        "discount_rate",
        F.when(F.col("gross") == 0, F.lit(None).cast("double")).otherwise(
            F.col("discount_amount").cast("double") / F.col("gross").cast("double")
        ),
    )


def sales_by_special_offer(fact: DataFrame, offer: DataFrame) -> DataFrame:
    """Gross, net and given-away amounts per special offer."""
    lines = fact.where(F.col("unit_price_discount").isNotNull())
    agg = lines.groupBy("special_offer_id").agg(
        F.count(F.lit(1)).alias("line_cnt"),
        F.sum("order_qty").cast("bigint").alias("total_qty"),
        F.sum(F.col("order_qty").cast("decimal(10,0)") * F.col("unit_price")).cast(AMOUNT).alias("gross"),
        F.sum("sub_total").cast(AMOUNT).alias("net"),
    )
    names = offer.select("special_offer_id", "description")
    return agg.join(names, "special_offer_id", "left").select(
        "special_offer_id",
        "description",
        "line_cnt",
        "total_qty",
        "gross",
        "net",
        (F.col("gross") - F.col("net")).cast("decimal(30,4)").alias("discount_amount"),
    )


def offer_uplift(
    fact: DataFrame, offer: DataFrame, first: dt.date = DEFAULT_START, years: int = DEFAULT_YEARS
) -> DataFrame:
    """Per special offer: lines and net sales of its products inside and outside its date window.

    An offer's products are those that some line sold under it; all their lines count. Lines
    are reduced to daily sales per product first, so their number does not matter to the
    joins with offers, and sales outside a window are a product's total less those inside.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    daily = (
        fact.groupBy("special_offer_id", "product_id", _key_date(F.col("date_key")).alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sub_total").alias("net"))
        .checkpoint(eager=True)
    )
    per_day = daily.groupBy("product_id", "day").agg(F.sum("lines").alias("lines"), F.sum("net").alias("net"))
    windows = offer.select(
        "special_offer_id", "description", F.to_date("start_date").alias("begins"), F.to_date("end_date").alias("ends")
    )
    products = daily.select("special_offer_id", "product_id").distinct().join(windows, "special_offer_id")
    inside = F.col("day").between(F.col("begins"), F.col("ends"))
    part = lambda name, where: F.sum(F.when(where, F.col(name)))
    sales = (
        products.join(per_day, "product_id")
        .groupBy("special_offer_id", "product_id")
        .agg(*[part(n, w).alias(f"{n}_{side}") for n in ("lines", "net") for side, w in (("in", inside), ("out", ~inside))])
        .groupBy("special_offer_id")
        .agg(F.count(F.lit(1)).alias("products"), *[F.sum(f"{n}_{s}").alias(f"{n}_{s}") for n in ("lines", "net") for s in ("in", "out")])
    )
    last = calendar_end(first, years)
    days = F.datediff(F.least("ends", F.lit(last)), F.greatest("begins", F.lit(first))) + 1
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    compared = windows.join(sales, "special_offer_id", "left").select(
        "special_offer_id",
        "description",
        count("products").alias("product_cnt"),
        F.greatest(days, F.lit(0)).alias("days_inside"),
        (F.lit((last - first).days + 1) - F.greatest(days, F.lit(0))).alias("days_outside"),
        count("lines_in").alias("lines_inside"),
        count("lines_out").alias("lines_outside"),
        F.coalesce("net_in", _zero()).cast(AMOUNT).alias("net_inside"),
        F.coalesce("net_out", _zero()).cast(AMOUNT).alias("net_outside"),
    )
    per_day_inside = F.col("net_inside").cast("double") / F.col("days_inside")
    per_day_outside = F.col("net_outside").cast("double") / F.col("days_outside")
    comparable = (F.col("days_inside") > 0) & (F.col("days_outside") > 0) & (F.col("net_outside") != 0)
    return compared.withColumn("uplift", F.when(comparable, per_day_inside / per_day_outside))


def product_pair_affinity(fact: DataFrame, min_support: int = 20) -> DataFrame:
    """Product pairs bought in the same order, with support, confidence and lift.

    Exact, with Apriori pruning: a pair can only reach min_support when both of
    its products do, so baskets keep only products found in at least
    min_support orders before the self-join. Baskets are distinct (order,
    product) rows, so one order yields at most one pair per two distinct
    frequent products, however many lines it has; the basket of a very large
    order is split across tasks by adaptive execution's skew-join handling,
    which splits both sides of a skewed self-join partition. Pair counts are
    aggregated with a map-side partial step.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    # Baskets are checkpointed once: the order count, the product counts and the
    # pair join all read them without recomputing the fact.
    baskets = fact.select("sales_order_id", "product_id").distinct().checkpoint(eager=True)
    n_orders = baskets.select("sales_order_id").distinct().count()
    product_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_p"))
    frequent = product_orders.where(F.col("n_p") >= min_support)
    kept = baskets.join(frequent.select("product_id"), "product_id")
    a = kept.select("sales_order_id", F.col("product_id").alias("product_a"))
    b = kept.select("sales_order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "sales_order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_support)
    )
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n_p").alias("n_a"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n_p").alias("n_b"))
    joined = pairs.join(na, "product_a").join(nb, "product_b")
    pair = F.col("pair_orders").cast("double")
    return joined.select(
        "product_a",
        "product_b",
        "pair_orders",
        (pair / F.col("n_a")).alias("confidence_ab"),
        (pair / F.col("n_b")).alias("confidence_ba"),
        (pair * F.lit(n_orders) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


# Pricing and quotas -----------------------------------------------------------

def product_price_drift(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per product and order month: how far line unit prices sit from the
    product's list price.

    Columns: product_id, year, month, line_cnt, list_price, min_unit_price,
    max_unit_price, max_deviation (largest |unit_price - list_price| /
    list_price, double; NULL when the list price is 0 or the product is
    unknown). Lines are aggregated per product and month before the join with
    the product table.
    """
    monthly = fact.groupBy(
        "product_id", _key_year(F.col("date_key")).alias("year"), _key_month(F.col("date_key")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("line_cnt"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )
    prices = product.select(F.col("product_id").alias("p_id"), "list_price")
    joined = monthly.join(prices, monthly["product_id"] == prices["p_id"], "left")
    lp = F.col("list_price")
    spread = F.greatest(F.abs(F.col("min_unit_price") - lp), F.abs(F.col("max_unit_price") - lp))
    return joined.select(
        "product_id",
        "year",
        "month",
        "line_cnt",
        "list_price",
        "min_unit_price",
        "max_unit_price",
        F.when(lp.isNull() | (lp == 0), F.lit(None).cast("double"))
        .otherwise(spread.cast("double") / lp.cast("double"))
        .alias("max_deviation"),
    )


def sales_person_quota_attainment(summary: DataFrame, sales_person: DataFrame) -> DataFrame:
    """Per salesperson and order year: orders, net sales and the share of the
    salesperson's sales quota they reach.

    Columns: sales_person_id, year, order_cnt, net_sales, sales_quota,
    attainment (net_sales / sales_quota, double; NULL without a quota or when it
    is 0). Orders without a salesperson (the unknown member) are left out.
    """
    yearly = summary.where(F.col("sales_person_id") != F.lit(-99)).groupBy(
        "sales_person_id", _key_year(F.col("date_key")).alias("year")
    ).agg(
        F.count(F.lit(1)).alias("order_cnt"),
        _sum_or_zero(F.col("total_amount")).alias("net_sales"),
    )
    quotas = sales_person.select(F.col("entity_id").alias("sp_id"), "sales_quota")
    joined = yearly.join(quotas, yearly["sales_person_id"] == quotas["sp_id"], "left")
    quota = F.col("sales_quota")
    return joined.select(
        "sales_person_id",
        "year",
        "order_cnt",
        "net_sales",
        "sales_quota",
        F.when(quota.isNull() | (quota == 0), F.lit(None).cast("double"))
        .otherwise(F.col("net_sales").cast("double") / quota.cast("double"))
        .alias("attainment"),
    )
