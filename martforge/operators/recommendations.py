"""Product recommendations from what customers with similar purchases bought."""

from __future__ import annotations

import datetime as dt
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import ensure_checkpoint_dir

# About how many purchases a group of customers has that one task scores.
GROUP_PURCHASES = 500_000
# About how many products are candidates in one task.
BLOCK_CANDIDATES = 1_024
# Customers whose scores are in memory at once.
SCORED_CUSTOMERS = 1_024


def product_similarities(bought: DataFrame) -> DataFrame:
    """Cosine similarity of products that some customer bought both of, each with itself included.

    bought has one row per customer and product. Pairs are counted in one direction only, and
    a product's pair with itself counts its buyers.
    """
    one = bought.select("customer_id", F.col("product_id").alias("one"))
    two = bought.select("customer_id", F.col("product_id").alias("two"))
    pairs = one.join(two, "customer_id").where("one <= two").groupBy("one", "two").agg(F.count(F.lit(1)).alias("both"))
    # Three uses follow; there are at most as many rows as pairs of products.
    pairs = pairs.checkpoint()
    buyers = pairs.where("one = two")
    measured = (
        pairs.join(buyers.select("one", F.col("both").alias("buyers_one")), "one")
        .join(buyers.select("two", F.col("both").alias("buyers_two")), "two")
        .select("one", "two", (F.col("both") / F.sqrt(F.col("buyers_one") * F.col("buyers_two"))).alias("similarity"))
    )
    return measured.union(measured.where("one < two").select("two", "one", "similarity"))


def _best_candidates(count: int, bought: pa.Table, similar: pa.Table) -> pa.Table:
    """The best `count` candidates of each customer of a group, scored as products of matrices."""
    known_customers = pc.dictionary_encode(bought["customer_id"].combine_chunks(), null_encoding="encode")
    customers, customer = known_customers.dictionary, known_customers.indices.to_numpy()
    products, one = np.unique(similar["one"].to_numpy(), return_inverse=True)
    candidates, two = np.unique(similar["two"].to_numpy(), return_inverse=True)
    similarity = np.zeros((len(products), len(candidates)))
    similarity[one, two] = similar["similarity"].to_numpy()
    order = np.argsort(customer, kind="stable")
    customer, bought_product = customer[order], bought["product_id"].to_numpy()[order]
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for begin in range(0, len(customers) if len(candidates) else 0, SCORED_CUSTOMERS):
        size = min(SCORED_CUSTOMERS, len(customers) - begin)
        rows = slice(*np.searchsorted(customer, (begin, begin + size)))

        def owned(items: np.ndarray) -> np.ndarray:
            place = np.minimum(np.searchsorted(items, bought_product[rows]), len(items) - 1)
            known = items[place] == bought_product[rows]
            matrix = np.zeros((size, len(items)))
            matrix[customer[rows][known] - begin, place[known]] = 1
            return matrix

        scores = np.floor(owned(products) @ similarity * 1e6 + 0.5) / 1e6
        scores[owned(candidates) > 0] = 0
        # Candidates are in the order of their ids, which a stable sort keeps among equal scores.
        best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        score = np.take_along_axis(scores, best, axis=1)
        who, rank = np.nonzero(score > 0)
        parts.append((begin + who, candidates[best[who, rank]], score[who, rank]))
    who, product, score = (pa.array(np.concatenate(values)) for values in zip(*parts))
    return pa.Table.from_arrays([customers.take(who), product, score], names=["customer_id", "product_id", "score"])


def recommend_products(fact: DataFrame, product: DataFrame, on_sale: dt.date, count: int = 5) -> DataFrame:
    """Per customer, the products not yet bought that are most similar to all that it bought.

    A product's score is the sum of those similarities, rounded to six decimals; products that
    score 0 and those no longer sold on the day on_sale are left out. Equal scores rank by
    product id. Customers are scored in groups, each against blocks of candidates, so only a
    customer's best candidates of a block ever become rows.
    """
    spark = fact.sparkSession
    ensure_checkpoint_dir(spark)
    bought = fact.select("customer_id", "product_id").distinct().repartition("customer_id").checkpoint()
    sold = F.col("sell_end_date").isNull() | (F.col("sell_end_date") >= F.lit(on_sale.isoformat()).cast("timestamp_ntz"))
    candidates = product_similarities(bought).join(
        product.where(sold).select(F.col("product_id").alias("two")), "two", "left_semi"
    )
    groups = 1 + bought.count() // GROUP_PURCHASES
    blocks = 1 + product.where(sold).count() // BLOCK_CANDIDATES
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = bought.dropna(subset=["product_id"]).select(
        "*", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int").alias("group"), every(blocks).alias("block")
    )
    similar = candidates.select(
        "one", "two", "similarity", every(groups).alias("group"), F.pmod(F.xxhash64("two"), F.lit(blocks)).cast("int").alias("block")
    )
    scores = dealt.groupBy("group", "block").cogroup(similar.groupBy("group", "block")).applyInArrow(
        partial(_best_candidates, count), "customer_id bigint, product_id bigint, score double"
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "customer_id", "rank", "product_id", "score"
    )
