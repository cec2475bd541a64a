"""Current versions of change-feed tables.

Order headers and lines arrive as change feeds: exact repeats and later
revisions of the same key. The mart works on one current version per key.

Most keys occur once. The keys alone are counted first, and only rows whose key may
repeat are dealt out by it, ranked in a window and reduced to rank 1. Spark plans the
rank as a partial per-partition group limit before the shuffle (exact copies of a key
collapse map-side, so a key with huge numbers of copies does not flood one task), a hash
exchange on the key, and a final group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER_SCHEMA = (
    "sales_order_id bigint, revision_number int, order_date timestamp_ntz, due_date timestamp_ntz, "
    "ship_date timestamp_ntz, status int, online_order_flag boolean, customer_id bigint, sales_person_id bigint, "
    "territory_id int, ship_method_id int, purchase_order_number string, comment string, modified_date timestamp_ntz"
)

LINE_SCHEMA = (
    "sales_order_id bigint, sales_order_detail_id bigint, carrier_tracking_number string, order_qty int, "
    "product_id bigint, special_offer_id int, unit_price decimal(19,4), unit_price_discount decimal(5,4), "
    "line_total decimal(38,6), modified_date timestamp_ntz"
)

HEADER_COLUMNS = [column.split()[0] for column in HEADER_SCHEMA.split(", ")]
LINE_COLUMNS = [column.split()[0] for column in LINE_SCHEMA.split(", ")]


# Size of the table of marks that tells which keys may be in a set.
MARK_BITS = 25


def with_mark(df: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """df with the boolean `name`, which is true where `key` is among `keys`, a table of one column of the same type.

    Each of the keys sets one of 2**MARK_BITS bits, which go to all rows, so df is not
    shuffled. A few other keys count as found too, and with very many keys most do.
    """

    def place(column: str) -> tuple[Column, Column]:
        spot = F.pmod(F.xxhash64(column), F.lit(1 << MARK_BITS))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), spot.bitwiseAND(63).cast("int"))
        return F.shiftright(spot, 6), bit

    slot, bit = place(keys.columns[0])
    marks = keys.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_marks"))
    slot, bit = place(key)
    marked = df.join(F.broadcast(marks), slot == F.col("_slot"), "left")
    found = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    return marked.withColumn(name, found).drop("_slot", "_marks")


def with_repeats(df: DataFrame, key: str) -> DataFrame:
    """df with `_repeats`, which is false only where the key occurs once in df (see with_mark)."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return with_mark(df, key, repeated.select(key), "_repeats")


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """One row per key: the row with the highest version value.

    Rows equal in key and version must be copies of each other, so which copy is
    kept does not matter. Rows whose version is NULL rank last.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def _current(feed: DataFrame, key: str, version: str) -> DataFrame:
    """latest_per_key for a feed in which most keys occur once."""
    marked = with_repeats(feed, key)
    repeated, single = (marked.where(rows).drop("_repeats") for rows in ("_repeats", "NOT _repeats"))
    return single.union(latest_per_key(repeated, key, version))


def current_order_headers(header: DataFrame) -> DataFrame:
    """Per sales_order_id, the header with the highest revision_number."""
    return _current(header.select(*HEADER_COLUMNS), "sales_order_id", "revision_number")


def current_order_lines(detail: DataFrame) -> DataFrame:
    """Per sales_order_detail_id, the line with the latest modified_date."""
    return _current(detail.select(*LINE_COLUMNS), "sales_order_detail_id", "modified_date")
