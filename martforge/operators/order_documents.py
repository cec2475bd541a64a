"""Orders as nested documents, for a search index or customer service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.facts import ORDER_KEYS

DOCUMENT_SCHEMA = (
    "sales_order_id bigint, order_date date, channel string, customer_name string, sales_person string, "
    "sales_country string, ship_method string, total_amount decimal(29,4), "
    "lines array<struct<line_item:bigint,product_name:string,category:string,offer:string,order_qty:int,"
    "sub_total:decimal(19,4)>>"
)


def order_documents(
    fact: DataFrame,
    orders: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    sales_person: DataFrame,
    territory: DataFrame,
    offer: DataFrame,
    ship_method: DataFrame,
) -> DataFrame:
    """One row per order of the fact, with names instead of ids and its lines nested in order.

    orders are the current order headers. Customers are named from their narrow rows, which
    then meet the documents by order id, so no nested lines are dealt out by customer. A name
    is NULL when its id is NULL or unknown. A document holds all lines of its order, so one
    order's lines must fit into one task.
    """
    named = fact.join(
        product.select("product_id", "product_name", "category"), "product_id", "left"
    ).join(offer.select("special_offer_id", F.col("description").alias("offer")), "special_offer_id", "left")
    line = F.struct("line_item", "product_name", "category", "offer", "order_qty", "sub_total")
    # Grouped by the order's id alone, the documents already lie where their buyers are joined.
    documents = named.groupBy("sales_order_id").agg(
        *[F.first(c).alias(c) for c in ORDER_KEYS if c != "sales_order_id"],
        F.sum("sub_total").cast("decimal(29,4)").alias("total_amount"),
        F.sort_array(F.collect_list(line)).alias("lines"),
    )
    buyers = orders.select("sales_order_id", "customer_id").join(
        customer.select("customer_id", F.col("sold_to_name").alias("customer_name")), "customer_id"
    )
    return (
        documents.join(buyers.drop("customer_id"), "sales_order_id", "left")
        .join(sales_person.select("sales_person_id", "sales_person"), "sales_person_id", "left")
        .join(territory.select("territory_id", "sales_country"), "territory_id", "left")
        .join(ship_method.select("ship_method_id", "ship_method"), "ship_method_id", "left")
        .select(
            "sales_order_id",
            F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("order_date"),
            F.when(~F.col("online_order_flag"), "Retail").otherwise("Online").alias("channel"),
            "customer_name", "sales_person", "sales_country", "ship_method", "total_amount", "lines",
        )
    )


def write_documents(documents: DataFrame, path: str) -> DataFrame:
    """Replace the documents at path, one JSON object per line, and return them as stored.

    The files are compressed with gzip. Fields that are NULL are left out of them.
    """
    documents.write.mode("overwrite").json(path, compression="gzip")
    return documents.sparkSession.read.schema(DOCUMENT_SCHEMA).json(path)
