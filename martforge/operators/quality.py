"""Data-quality audits of the source tables and of what the mart drops.

Rule checks are evaluated in one pass per table: each rule is a boolean column,
the names of the broken rules are collected into an array and exploded, so a
table is scanned once however many rules it has. Lookups against other tables
use left joins against distinct keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import days_between, decode_code, is_midnight, net_amount, tidy_code
from martforge.operators.calendar import DEFAULT_START, DEFAULT_YEARS, _as_date, calendar_end
from martforge.operators.dimensions import COUNTRY_LABELS
from martforge.operators.facts import calendar_match
from martforge.operators.versions import current_order_headers, current_order_lines

# Person type codes that the customer and salesperson dimensions recognise.
KNOWN_PERSON_TYPES = ("IN", "SC", "SP", "EM", "VC", "GC")


def broken_rules(df: DataFrame, rules: Sequence[tuple[str, F.Column]], keep: Sequence[str], name: str) -> DataFrame:
    """One row per (input row, broken rule): the kept columns plus the rule name.

    A rule whose condition is NULL (unknown) counts as not broken.
    """
    names = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
    return df.select(*keep, F.explode(names).alias(name))


def lookup_flag(df: DataFrame, column: str, ids: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Adds boolean `flag`: whether df[column] matches an id of `ids` (false when NULL)."""
    keys = ids.select(F.col(id_col).alias(f"{flag}_key")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(keys, df[column] == keys[f"{flag}_key"], "left").drop(f"{flag}_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# References -----------------------------------------------------------------

# (referring table, column, referenced table, referenced id)
REFERENCES: list[tuple[str, str, str, str]] = [
    ("sales_order_header", "customer_id", "sales_customer", "customer_id"),
    ("sales_order_header", "sales_person_id", "sales_person", "entity_id"),
    ("sales_order_header", "territory_id", "sales_territory", "territory_id"),
    ("sales_order_header", "ship_method_id", "ship_method", "ship_method_id"),
    ("sales_order_detail", "sales_order_id", "sales_order_header", "sales_order_id"),
    ("sales_order_detail", "product_id", "product", "product_id"),
    ("sales_order_detail", "special_offer_id", "special_offer", "special_offer_id"),
    ("sales_customer", "person_id", "person", "entity_id"),
    ("sales_customer", "store_id", "retail_store", "entity_id"),
    ("sales_customer", "territory_id", "sales_territory", "territory_id"),
    ("retail_store", "sales_person_id", "sales_person", "entity_id"),
    ("sales_person", "entity_id", "person", "entity_id"),
    ("product", "subcategory_id", "product_subcategory", "subcategory_id"),
    ("product_subcategory", "category_id", "product_category", "category_id"),
]


def referential_integrity_audit(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference between source tables: rows with a non-NULL id and how many
    of them point to no row of the referenced table."""
    parts = []
    for table, column, target, target_id in REFERENCES:
        # One row per id before the lookup, so an id on many rows does not weigh on one task.
        ids = sources[table].select(F.col(column).alias("ref")).dropna().groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
        flagged = lookup_flag(ids, "ref", sources[target], target_id, "found")
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("checked_rows"),
                F.coalesce(F.sum(F.when(~F.col("found"), F.col("n"))), F.lit(0)).alias("orphan_rows"),
            ).select(F.lit(f"{table}.{column}").alias("referring_column"), "checked_rows", "orphan_rows")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Keys -----------------------------------------------------------------------

# Key column of each table whose keys are checked for repeats.
KEYED_TABLES: list[tuple[str, str]] = [
    ("sales_order_header", "sales_order_id"),
    ("sales_order_detail", "sales_order_detail_id"),
    ("product", "product_id"),
    ("sales_customer", "customer_id"),
    ("person", "entity_id"),
    ("retail_store", "entity_id"),
]


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 128-bit fingerprint of a whole row (two seeded 64-bit hashes).

    Each column's NULL flag is hashed next to its value, so NULLs compare equal
    to each other and a NULL never matches a value in another column.
    """
    parts = [p for c in df.columns for p in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("h1"), F.xxhash64(F.lit(2), *parts).alias("h2"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, with their number of distinct versions.

    Rows are reduced to (key, row fingerprint) pairs, so only 24 bytes per row
    cross the shuffle however wide the table is, and exact copies collapse in a
    map-side partial aggregate first.
    """
    versions = df.groupBy(F.col(key).alias("_key"), row_fingerprint(df).alias("_fp")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return versions.groupBy("_key").agg(
        F.sum("_copies").cast("bigint").alias("row_cnt"), F.count(F.lit(1)).alias("version_cnt")
    ).where(F.col("row_cnt") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col("_key").cast("bigint").alias("key_value"),
        "row_cnt",
        "version_cnt",
    )


def duplicate_key_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for table, key in KEYED_TABLES:
        part = duplicate_keys(sources[table], key, table)
        out = part if out is None else out.unionByName(part)
    return out


# Orders and lines -----------------------------------------------------------

def calendar_drop_audit(
    header: DataFrame,
    detail: DataFrame,
    start=DEFAULT_START,
    years: int = DEFAULT_YEARS,
) -> DataFrame:
    """Current orders with current lines that the line fact drops at the calendar
    match, with the reason and the lines and amount lost."""
    orders = current_order_headers(header).where(
        ~calendar_match(F.col("order_date"), start, years)
    ).select("sales_order_id", "order_date")
    lines = current_order_lines(detail).groupBy("sales_order_id").agg(
        F.count(F.lit(1)).alias("lines_lost"), F.sum("line_total").cast("decimal(38,6)").alias("amount_lost")
    )
    first = F.lit(_as_date(start))
    last = F.lit(calendar_end(start, years)).cast("date")
    day = F.to_date("order_date")
    reason = (
        F.when(day < first, F.lit("before_calendar"))
        .when(day > last, F.lit("after_calendar"))
        .otherwise(F.lit("time_of_day"))
    )
    return orders.join(lines, "sales_order_id").select(
        "sales_order_id", "order_date", reason.alias("reason"), "lines_lost", "amount_lost"
    )


def line_total_reconciliation(detail: DataFrame) -> DataFrame:
    """Current lines whose stored line total differs from qty x price x (1 - discount)."""
    lines = current_order_lines(detail).withColumn(
        "computed_total",
        net_amount(F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"), scale=6),
    )
    return lines.where(
        F.col("line_total").isNotNull()
        & F.col("computed_total").isNotNull()
        & (F.col("line_total") != F.col("computed_total"))
    ).select(
        "sales_order_detail_id",
        "sales_order_id",
        F.col("line_total").alias("stored_total"),
        "computed_total",
        (F.col("line_total") - F.col("computed_total")).cast("decimal(38,6)").alias("difference"),
    )


def special_offer_compliance(detail: DataFrame, header: DataFrame, offer: DataFrame) -> DataFrame:
    """Current lines of current orders that used an offer outside its date window,
    quantity band or discount."""
    orders = current_order_headers(header).select("sales_order_id", "order_date")
    lines = current_order_lines(detail).select(
        "sales_order_id", "sales_order_detail_id", "special_offer_id", "order_qty", "unit_price_discount"
    )
    offers = (
        offer.select(
            F.col("special_offer_id").alias("o_id"), "start_date", "end_date", "min_qty", "max_qty",
            "discount_pct",
        )
    )
    joined = lines.join(orders, "sales_order_id").join(
        offers, F.col("special_offer_id") == F.col("o_id")
    )
    day = F.to_date("order_date")
    rules = [
        ("outside_dates", (day < F.to_date("start_date")) | (day > F.to_date("end_date"))),
        ("below_min_qty", F.col("order_qty") < F.col("min_qty")),
        ("above_max_qty", F.col("max_qty").isNotNull() & (F.col("order_qty") > F.col("max_qty"))),
        (
            "discount_differs",
            F.col("unit_price_discount").isNotNull() & (F.col("unit_price_discount") != F.col("discount_pct")),
        ),
    ]
    return broken_rules(joined, rules, ["sales_order_detail_id", "special_offer_id"], "rule")


def ship_date_anomalies(header: DataFrame) -> DataFrame:
    """Current orders whose ship date contradicts the order date or the status."""
    orders = current_order_headers(header)
    ship, status = F.col("ship_date"), F.col("status")
    rules = [
        ("ship_before_order", F.to_date(ship) < F.to_date("order_date")),
        ("date_without_shipped_status", ship.isNotNull() & (status != 5)),
        ("shipped_without_date", (status == 5) & ship.isNull()),
    ]
    flagged = orders.withColumn("days_to_ship", days_between(F.col("order_date"), ship))
    return broken_rules(flagged, rules, ["sales_order_id", "status", "days_to_ship"], "anomaly").select(
        "sales_order_id", "anomaly", "status", "days_to_ship"
    )


def orders_without_sales_person(header: DataFrame) -> DataFrame:
    """Current orders that carry no salesperson id."""
    return current_order_headers(header).where(F.col("sales_person_id").isNull()).select(
        "sales_order_id", "order_date", "online_order_flag", "customer_id"
    )


def late_arrival_profile(header: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per order month: change rows, rows arriving over 30 days late, and the largest lag."""
    lag = days_between(F.col("order_date"), F.col("modified_date"))
    return header.select(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"), lag.alias("lag")
    ).groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("change_rows"),
        F.count(F.when(F.col("lag") > late_after_days, F.lit(1))).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


# Customers, people, territories -----------------------------------------------

def customers_without_person(customer: DataFrame, person: DataFrame, store: DataFrame) -> DataFrame:
    """Customers whose person id is NULL or unknown, and whether a store stands in."""
    c = customer.select("customer_id", "person_id", "store_id")
    with_person = lookup_flag(c, "person_id", person, "entity_id", "person_found")
    missing = with_person.where(~F.col("person_found"))
    with_store = lookup_flag(missing, "store_id", store, "entity_id", "store_found")
    return with_store.select("customer_id", "person_id", "store_id", "store_found")


def person_data_quality(person: DataFrame) -> DataFrame:
    """Person rows whose names or type codes would mislead the dimensions."""
    first, last, ptype = F.col("first_name"), F.col("last_name"), F.col("person_type")
    padded = r"^\s|\s$"
    rules = [
        ("null_first_name", first.isNull()),
        ("null_last_name", last.isNull()),
        (
            "padded_name",
            F.coalesce(first.rlike(padded), F.lit(False)) | F.coalesce(last.rlike(padded), F.lit(False)),
        ),
        ("untidy_type", ptype != tidy_code(ptype)),
        ("unknown_type", ~tidy_code(ptype).isin(*KNOWN_PERSON_TYPES)),
    ]
    return broken_rules(person, rules, ["entity_id", "person_type"], "issue").select(
        "entity_id", "issue", "person_type"
    )


def territory_code_audit(territory: DataFrame, labels: Mapping[str, str] = COUNTRY_LABELS) -> DataFrame:
    """Country codes the exact mapping misses, and the label a tidied code would get."""
    code = F.col("country_code")
    exact = decode_code(code, labels, None)
    tidy = decode_code(tidy_code(code), labels, None)
    return territory.select(
        "territory_id",
        "country_code",
        exact.alias("exact_label"),
        tidy.alias("tidy_label"),
        (exact.isNull() & tidy.isNotNull()).alias("needs_fix"),
    )


# Row validation for quarantine ----------------------------------------------------

def header_rule_violations(
    header: DataFrame, customer: DataFrame, territory: DataFrame, ship_method: DataFrame
) -> DataFrame:
    """Every header row with `rules`, the array of rules it breaks (empty if clean)."""
    h = lookup_flag(header, "customer_id", customer, "customer_id", "_customer_found")
    h = lookup_flag(h, "territory_id", territory, "territory_id", "_territory_found")
    h = lookup_flag(h, "ship_method_id", ship_method, "ship_method_id", "_ship_found")
    rules = [
        ("ship_before_order", F.col("ship_date") < F.col("order_date")),
        ("unknown_customer", ~F.col("_customer_found")),
        ("unknown_territory", F.col("territory_id").isNotNull() & ~F.col("_territory_found")),
        ("unknown_ship_method", ~F.col("_ship_found")),
        ("order_time_of_day", ~is_midnight(F.col("order_date"))),
    ]
    names = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in rules]))
    return h.withColumn("rules", names).drop("_customer_found", "_territory_found", "_ship_found")


def line_rule_violations(
    detail: DataFrame, header: DataFrame, product: DataFrame, offer: DataFrame
) -> DataFrame:
    """Every line row with `rules`, the array of rules it breaks (empty if clean)."""
    d = lookup_flag(detail, "sales_order_id", header, "sales_order_id", "_order_found")
    d = lookup_flag(d, "product_id", product, "product_id", "_product_found")
    d = lookup_flag(d, "special_offer_id", offer, "special_offer_id", "_offer_found")
    computed = net_amount(F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"), scale=6)
    rules = [
        ("missing_discount", F.col("unit_price_discount").isNull()),
        ("bad_quantity", F.col("order_qty") < 1),
        ("bad_price", F.col("unit_price") <= 0),
        ("orphan_line", ~F.col("_order_found")),
        ("unknown_product", ~F.col("_product_found")),
        ("unknown_offer", ~F.col("_offer_found")),
        ("line_total_mismatch", F.col("line_total").isNotNull() & (F.col("line_total") != computed)),
    ]
    names = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in rules]))
    return d.withColumn("rules", names).drop("_order_found", "_product_found", "_offer_found")
