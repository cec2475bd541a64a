"""What a new build of the mart changes against an earlier one, before it is published."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import row_fingerprint
from martforge.operators.versions import with_mark
from martforge.plans.storage import count_rows, read_dataset, write_dataset

DATASET_KEYS: dict[str, tuple[str, ...]] = {
    "dim_calendar": ("date_key",),
    "dim_product": ("product_key",),
    "dim_channel": ("online_order_flag",),
    "dim_sales_territory": ("territory_id",),
    "dim_customer": ("customer_id",),
    "dim_sales_person": ("sales_person_id",),
    "dim_special_offer": ("special_offer_id",),
    "dim_ship_method": ("ship_method_id",),
    "fact_sales": ("sales_order_id", "line_item"),
    "fact_sales_summary": ("sales_order_id",),
}

COUNT_SCHEMA = (
    "dataset string, rows_before bigint, rows_after bigint, added bigint, removed bigint, changed bigint, unchanged bigint"
)


def _differing(before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """The values of `column` whose rows are not the same in both tables.

    Equal rows cancel out in the combined fingerprints. Rows with the same value that lie
    together are combined before the shuffle.
    """
    prints = [
        df.select(column, F.lit(side).alias("_side"), row_fingerprint(sorted(df.columns)).alias("_print"))
        for df, side in ((before, -1), (after, 1))
    ]
    combined = prints[0].union(prints[1]).groupBy(column).agg(
        F.sum("_side").alias("_rows"), *[F.bit_xor(f"_print.h{i}").alias(f"_h{i}") for i in (0, 1)]
    )
    return combined.where("_rows <> 0 OR _h0 <> 0 OR _h1 <> 0").select(column)


def changed_keys(before: DataFrame, after: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Keys whose row differs between two versions of a table, with `change`: added, removed or changed.

    The key must be unique in each version; a NULL in it equals NULL. Rows travel as their
    key and a fingerprint, and one aggregate over both versions finds all three kinds. With a
    key of several columns, such as an order and its line, only rows of the orders that differ travel.
    """
    if len(key) > 1:
        differing = _differing(before, after, key[0])
        before, after = (
            with_mark(df, key[0], differing, "_differs").where("_differs").drop("_differs") for df in (before, after)
        )

    def prints(df: DataFrame, side: str) -> DataFrame:
        others = sorted(c for c in df.columns if c not in key)
        halves = [F.col(f"_print.h{i}").alias(f"_{side}{i}") for i in (0, 1)]
        return df.select(*key, row_fingerprint(others).alias("_print")).select(*key, *halves)

    both = prints(before, "before").unionByName(prints(after, "after"), allowMissingColumns=True)
    sides = both.groupBy(*key).agg(*[F.max(c).alias(c) for c in both.columns if c not in key])
    change = (
        F.when(F.col("_before0").isNull(), "added")
        .when(F.col("_after0").isNull(), "removed")
        .when((F.col("_before0") != F.col("_after0")) | (F.col("_before1") != F.col("_after1")), "changed")
    )
    return sides.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def compare_builds(spark: SparkSession, before: str, after: str, target: str, parallelism: int = 4) -> DataFrame:
    """One row per dimension and fact dataset: its rows in two stored builds and how many keys differ.

    The differing keys of each dataset are written to a folder of its name under target.
    """

    def compare(name: str) -> tuple:
        old, new = (f"{build.rstrip('/')}/{name}" for build in (before, after))
        path = f"{target.rstrip('/')}/{name}"
        write_dataset(changed_keys(read_dataset(spark, old), read_dataset(spark, new), DATASET_KEYS[name]), path)
        kinds = dict(read_dataset(spark, path).groupBy("change").count().collect())
        added, removed, changed = (kinds.get(kind, 0) for kind in ("added", "removed", "changed"))
        rows = count_rows(spark, old)
        return name, rows, count_rows(spark, new), added, removed, changed, rows - removed - changed

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return spark.createDataFrame(list(pool.map(compare, DATASET_KEYS)), COUNT_SCHEMA)
