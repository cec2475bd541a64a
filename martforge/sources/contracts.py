"""Source contracts: the columns the mart reads from each source table.

A build checks these before it writes anything, so a renamed or retyped column
fails fast instead of producing a half-written mart.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Required columns of the twelve source tables, with the type each must have.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "product_category": [
        ("category_id", "int"), ("name", "string"), ("modified_date", "timestamp"),
    ],
    "product_subcategory": [
        ("subcategory_id", "int"), ("category_id", "int"), ("name", "string"),
        ("modified_date", "timestamp"),
    ],
    "product": [
        ("product_id", "bigint"), ("name", "string"), ("product_number", "string"),
        ("color", "string"), ("list_price", "decimal(19,4)"), ("subcategory_id", "int"),
        ("sell_start_date", "timestamp"), ("sell_end_date", "timestamp"),
        ("modified_date", "timestamp"),
    ],
    "sales_territory": [
        ("territory_id", "int"), ("name", "string"), ("country_code", "string"),
        ("sales_group", "string"), ("modified_date", "timestamp"),
    ],
    "ship_method": [
        ("ship_method_id", "int"), ("name", "string"), ("ship_base", "decimal(19,4)"),
        ("ship_rate", "decimal(19,4)"), ("modified_date", "timestamp"),
    ],
    "special_offer": [
        ("special_offer_id", "int"), ("description", "string"),
        ("discount_pct", "decimal(5,4)"), ("type", "string"), ("category", "string"),
        ("start_date", "timestamp"), ("end_date", "timestamp"), ("min_qty", "int"),
        ("max_qty", "int"), ("modified_date", "timestamp"),
    ],
    "sales_person": [
        ("entity_id", "bigint"), ("territory_id", "int"), ("sales_quota", "decimal(19,4)"),
        ("bonus", "decimal(19,4)"), ("commission_pct", "decimal(5,4)"),
        ("modified_date", "timestamp"),
    ],
    "person": [
        ("entity_id", "bigint"), ("person_type", "string"), ("name_style", "boolean"),
        ("title", "string"), ("first_name", "string"), ("middle_name", "string"),
        ("last_name", "string"), ("suffix", "string"), ("email_promotion", "int"),
        ("modified_date", "timestamp"),
    ],
    "retail_store": [
        ("entity_id", "bigint"), ("name", "string"), ("sales_person_id", "bigint"),
        ("modified_date", "timestamp"),
    ],
    "sales_customer": [
        ("customer_id", "bigint"), ("person_id", "bigint"), ("store_id", "bigint"),
        ("territory_id", "int"), ("account_number", "string"), ("modified_date", "timestamp"),
    ],
    "sales_order_header": [
        ("sales_order_id", "bigint"), ("revision_number", "int"), ("order_date", "timestamp"),
        ("due_date", "timestamp"), ("ship_date", "timestamp"), ("status", "int"),
        ("online_order_flag", "boolean"), ("customer_id", "bigint"),
        ("sales_person_id", "bigint"), ("territory_id", "int"), ("ship_method_id", "int"),
        ("purchase_order_number", "string"), ("comment", "string"),
        ("modified_date", "timestamp"),
    ],
    "sales_order_detail": [
        ("sales_order_id", "bigint"), ("sales_order_detail_id", "bigint"),
        ("carrier_tracking_number", "string"), ("order_qty", "int"), ("product_id", "bigint"),
        ("special_offer_id", "int"), ("unit_price", "decimal(19,4)"),
        ("unit_price_discount", "decimal(5,4)"), ("line_total", "decimal(38,6)"),
        ("modified_date", "timestamp"),
    ],
}

# Columns that the staging layer keeps for tables staged as a column subset.
STAGED_SUBSETS: dict[str, list[str]] = {
    "person": [
        "entity_id", "person_type", "name_style", "title", "first_name", "middle_name", "last_name", "suffix",
        "email_promotion",
    ],
    "retail_store": ["entity_id", "name", "sales_person_id"],
    "sales_customer": ["customer_id", "person_id", "store_id", "territory_id"],
}

_INTEGRAL_WIDTH = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4}

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("problem", T.StringType(), False),
    T.StructField("found_type", T.StringType(), True),
])


def type_compatible(required: str, found: T.DataType) -> bool:
    """True when a found column type can stand in for the required one.

    Integers may be wider, decimals may carry more integer digits or scale, and a
    timestamp may be with or without zone.
    """
    name = found.simpleString()
    if required in _INTEGRAL_WIDTH:
        return name in _INTEGRAL_WIDTH and _INTEGRAL_WIDTH[name] >= _INTEGRAL_WIDTH[required]
    if required.startswith("decimal"):
        if not isinstance(found, T.DecimalType):
            return False
        precision, scale = (int(x) for x in required[8:-1].split(","))
        return found.scale >= scale and found.precision - found.scale >= precision - scale
    if required == "timestamp":
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return name == required


def column_violations(
    sources: Mapping[str, DataFrame],
    required: Mapping[str, list[tuple[str, str]]] = REQUIRED_COLUMNS,
) -> list[tuple[str, str, str, str | None]]:
    """(table, column, 'missing' | 'type', found type) for every broken requirement.

    Reads only schemas, so it costs no Spark job.
    """
    out: list[tuple[str, str, str, str | None]] = []
    for table, columns in required.items():
        df = sources.get(table)
        fields = {} if df is None else {f.name.lower(): f for f in df.schema.fields}
        for column, dtype in columns:
            field = fields.get(column.lower())
            if field is None:
                out.append((table, column, "missing", None))
            elif not type_compatible(dtype, field.dataType):
                out.append((table, column, "type", field.dataType.simpleString()))
    return out


def validate_source_columns(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per missing or mistyped required column; empty when all is well."""
    return spark.createDataFrame(column_violations(sources), VIOLATION_SCHEMA)


class SourceContractError(ValueError):
    """Raised when source tables lack required columns or have incompatible types."""


def require_source_columns(sources: Mapping[str, DataFrame]) -> None:
    """Stop before any write when a required column is missing or mistyped."""
    problems = column_violations(sources)
    if problems:
        detail = "; ".join(f"{t}.{c}: {p} ({f})" for t, c, p, f in problems)
        raise SourceContractError(f"source tables break the column contract: {detail}")
