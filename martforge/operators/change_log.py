"""What changed in orders and order lines after their first version, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.versions import HEADER_COLUMNS, LINE_COLUMNS, with_repeats


def _as_text(df: DataFrame, name: str) -> Column:
    """The column as text; timestamps always with six decimal places."""
    text = F.col(name).cast("string")
    if not df.schema[name].dataType.typeName().startswith("timestamp"):
        return text
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")


def version_changes(feed: DataFrame, entity: str, key: str, version: str, columns: list[str]) -> DataFrame:
    """One row per column in which a version of a key differs from the one before.

    Only rows whose key may repeat are dealt out by it. Copies of a version collapse before,
    so a key that repeats very often does not flood one task. Values compare as text, NULL equal to NULL.
    """
    compared = [c for c in columns if c not in (key, version, "modified_date")]
    texts = F.struct(*[_as_text(feed, c).alias(c) for c in compared]).alias("values")
    keys = dict.fromkeys([key, version, "modified_date"])
    repeated = with_repeats(feed, key).where("_repeats")
    versions = repeated.select(*keys, texts).dropDuplicates([key, version])
    in_order = Window.partitionBy(key).orderBy(version)
    numbered = versions.select(
        F.col(key).alias("entity_id"),
        F.row_number().over(in_order).alias("version"),
        F.col("modified_date").alias("changed_at"),
        "values",
        F.lag("values").over(in_order).alias("before"),
    ).where("version > 1 AND NOT (values <=> before)")
    fields = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("before")[c].alias("old_value"), F.col("values")[c].alias("new_value"))
        for c in compared
    ])
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return numbered.select("entity_id", "version", "changed_at", F.explode(changed).alias("field")).select(
        F.lit(entity).alias("entity"), "entity_id", "version", "field.column_name", "changed_at",
        "field.old_value", "field.new_value",
    )


def order_change_log(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Every change of an order or an order line, with the old and the new value as text.

    An order's versions follow its revision numbers, a line's its modification dates.
    """
    return version_changes(header, "order", "sales_order_id", "revision_number", HEADER_COLUMNS).unionByName(
        version_changes(detail, "line", "sales_order_detail_id", "modified_date", LINE_COLUMNS)
    )
