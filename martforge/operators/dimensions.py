"""Dimension tables of the sales star.

Each function is a pure DataFrame transformation of staged source tables. Spark
chooses the joins by the sizes that it measures: the code tables (categories,
subcategories, territories, offers, ship methods) are small, while the person,
store and customer tables grow with the business.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions import concat_skip_nulls, concat_strict, decode_code

# Country labels of the default territory dimension, by exact country code.
COUNTRY_LABELS: dict[str, str] = {
    "US": "United States",
    "CA": "Canada",
    "FR": "France",
    "DE": "Germany",
    "AU": "Australia",
    "GB": "Great Britain",
}

# Country labels of the alternative rule set; the British label is spelled so on purpose.
COUNTRY_LABELS_MAIN: dict[str, str] = {
    "US": "United States",
    "CA": "Canada",
    "FR": "France",
    "DE": "Germany",
    "AU": "Australia",
    "GB": "United Kindom",
}

# The unknown salesperson member that orders without a salesperson point to.
UNKNOWN_SALES_PERSON_ID = -99
UNKNOWN_SALES_PERSON_NAME = "No SalesPerson"
UNKNOWN_SALES_PERSON_TYPE = "NS"

PRODUCT_COLUMNS = [
    "product_key", "category_id", "category", "subcategory_id", "subcategory", "product_id",
    "product_name", "product_number", "orphan_flag",
]


def dim_product(
    product: DataFrame,
    subcategory: DataFrame,
    category: DataFrame,
    keep_orphans: bool = False,
) -> DataFrame:
    """Product dimension flattened over subcategory and category.

    By default only fully categorised products are kept (inner joins), so the
    orphan flag is always 'N'. With keep_orphans every product is kept (left
    joins) and products without a subcategory id are flagged 'Y'.
    """
    how = "left" if keep_orphans else "inner"
    sub = (
        subcategory.select(
            F.col("subcategory_id").alias("sub_id"),
            F.col("category_id").alias("sub_category_id"),
            F.col("name").alias("subcategory"),
        )
    )
    cat = (
        category.select(F.col("category_id").alias("cat_id"), F.col("name").alias("category"))
    )
    p = product.select("product_id", "name", "product_number", "subcategory_id")
    joined = p.join(sub, p["subcategory_id"] == sub["sub_id"], how).join(
        cat, F.col("sub_category_id") == cat["cat_id"], how
    )
    return joined.select(
        F.col("product_id").alias("product_key"),
        F.col("cat_id").alias("category_id"),
        F.col("category"),
        F.col("sub_id").alias("subcategory_id"),
        F.col("subcategory"),
        F.col("product_id"),
        F.col("name").alias("product_name"),
        F.col("product_number"),
        F.when(F.col("subcategory_id").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias(
            "orphan_flag"
        ),
    )


def dim_channel(header: DataFrame) -> DataFrame:
    """One row per channel flag value seen on orders, NULL included.

    False is 'Retail'; true and NULL are 'Online'. Distinct runs as a partial
    aggregate, so at most three rows per task cross the shuffle.
    """
    flags = header.select("online_order_flag").distinct()
    return flags.select(
        "online_order_flag",
        F.when(~F.col("online_order_flag"), F.lit("Retail"))
        .otherwise(F.lit("Online"))
        .alias("channel"),
    )


def dim_sales_territory(
    territory: DataFrame,
    labels: Mapping[str, str] = COUNTRY_LABELS,
    default: str | None = "Error",
) -> DataFrame:
    """Territory dimension with a country label decoded by exact code comparison."""
    return territory.select(
        "territory_id",
        F.col("name").alias("sales_territory"),
        "country_code",
        decode_code(F.col("country_code"), labels, default).alias("sales_country"),
        "sales_group",
    )


def dim_sales_territory_main(territory: DataFrame) -> DataFrame:
    """Territory dimension under the alternative labels (NULL for unmapped codes)."""
    return dim_sales_territory(territory, COUNTRY_LABELS_MAIN, None)


def _look_up(rows: DataFrame, table: DataFrame, ref: str, key: str, row_id: str) -> DataFrame:
    """Left join of rows with table on ref = key, where many rows may have no ref.

    Equal join keys meet in one task, and so would all NULLs. A second key that differs
    among rows without a ref spreads them; it is 0 on both sides wherever a match is possible.
    """
    spread = F.when(F.col(ref).isNull(), F.xxhash64(row_id)).otherwise(0)
    left = rows.withColumn("_spread", spread)
    # Always 0, but not as a constant, which Spark would not deal rows out by.
    right = table.withColumn("_matched", F.pmod(F.col(key), F.lit(1)).cast("bigint"))
    same = (F.col(ref) == F.col(key)) & (F.col("_spread") == F.col("_matched"))
    return left.join(right, same, "left").drop("_spread", "_matched")


def dim_customer(
    customer: DataFrame,
    person: DataFrame,
    store: DataFrame,
    skip_null_names: bool = False,
) -> DataFrame:
    """Customer dimension naming whom each customer sells to.

    A store wins when the customer's store id matches a store; otherwise the
    person id and the person's name are used. Two left joins keep every customer
    exactly once (person and store ids are unique in their tables).
    """
    per = person.select(
        F.col("entity_id").alias("per_id"),
        F.col("person_type").alias("per_type"),
        "first_name",
        "last_name",
    )
    st = store.select(F.col("entity_id").alias("store_entity_id"), F.col("name").alias("store_name"))
    c = customer.select("customer_id", "person_id", "store_id")
    joined = _look_up(c, per, "person_id", "per_id", "customer_id")
    joined = _look_up(joined, st, "store_id", "store_entity_id", "customer_id")
    store_found = F.col("store_entity_id").isNotNull()
    person_found = F.col("per_id").isNotNull()
    if skip_null_names:
        person_name = concat_skip_nulls(F.col("first_name"), F.col("last_name"))
    else:
        person_name = concat_strict(F.col("first_name"), F.col("last_name"))
    return joined.select(
        "customer_id",
        F.when(person_found, F.col("per_type")).otherwise(F.lit("NA")).alias("person_type"),
        F.when(store_found, F.col("store_id")).otherwise(F.col("person_id")).alias("sold_to_id"),
        F.when(store_found, F.col("store_name")).otherwise(person_name).alias("sold_to_name"),
        F.when(store_found, F.lit(1)).otherwise(F.lit(0)).alias("store_flag"),
    )


def dim_customer_skip_null_names(
    customer: DataFrame, person: DataFrame, store: DataFrame
) -> DataFrame:
    return dim_customer(customer, person, store, skip_null_names=True)


def unknown_sales_person(spark: SparkSession) -> DataFrame:
    schema = T.StructType([
        T.StructField("sales_person_id", T.LongType(), False),
        T.StructField("sales_person", T.StringType(), True),
        T.StructField("person_type", T.StringType(), True),
    ])
    return spark.createDataFrame(
        [(UNKNOWN_SALES_PERSON_ID, UNKNOWN_SALES_PERSON_NAME, UNKNOWN_SALES_PERSON_TYPE)], schema
    )


def dim_sales_person(sales_person: DataFrame, person: DataFrame) -> DataFrame:
    """Salespeople named from their person rows, plus exactly one unknown member.

    Salespeople without a person row are absent. A source row that already uses
    the unknown member's id is left out, so the unknown member occurs once.
    """
    sp = (
        sales_person.select(F.col("entity_id").alias("sales_person_id"))
        .where(F.col("sales_person_id") != F.lit(UNKNOWN_SALES_PERSON_ID))
    )
    per = person.select("entity_id", "person_type", "first_name", "last_name")
    named = sp.join(per, sp["sales_person_id"] == per["entity_id"], "inner").select(
        F.col("sales_person_id").cast("bigint").alias("sales_person_id"),
        concat_strict(F.col("first_name"), F.col("last_name")).alias("sales_person"),
        "person_type",
    )
    return named.unionByName(unknown_sales_person(sales_person.sparkSession))


def dim_special_offer(offer: DataFrame) -> DataFrame:
    """Special offers with their validity dates reduced to calendar days."""
    return offer.select(
        "special_offer_id",
        "description",
        "discount_pct",
        F.col("type").alias("offer_type"),
        F.col("category").alias("offer_category"),
        F.to_date("start_date").alias("start_date"),
        F.to_date("end_date").alias("end_date"),
        "min_qty",
        "max_qty",
    )


def dim_ship_method(ship_method: DataFrame) -> DataFrame:
    return ship_method.select("ship_method_id", F.col("name").alias("ship_method"))
