"""Reference SQL (DuckDB dialect) for the row-count tables that builds return."""

from __future__ import annotations

from martforge.operators import dimensions_sql as d
from martforge.operators import facts_sql as f
from martforge.sources import SOURCE_TABLES, STAGED_SUBSETS


def _counts(datasets: list[tuple[str, str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dataset, '{layer}' AS layer, (SELECT count(*) FROM ({sql})) AS row_count"
        for name, layer, sql in datasets
    )


def _mart_counts(calendar: str, territory: str, customer: str, fact: str) -> str:
    staged = [(f"stg_{t}", "staging", f"SELECT * FROM {t}") for t in SOURCE_TABLES]
    summary = f.FACT_SALES_SUMMARY.replace(f.FACT_SALES, fact)
    return _counts(staged + [
        ("dim_calendar", "dimension", calendar),
        ("dim_product", "dimension", d.DIM_PRODUCT),
        ("dim_channel", "dimension", d.DIM_CHANNEL),
        ("dim_sales_territory", "dimension", territory),
        ("dim_customer", "dimension", customer),
        ("dim_sales_person", "dimension", d.DIM_SALES_PERSON),
        ("dim_special_offer", "dimension", d.DIM_SPECIAL_OFFER),
        ("dim_ship_method", "dimension", d.DIM_SHIP_METHOD),
        ("fact_sales", "fact", fact),
        ("fact_sales_summary", "fact", summary),
    ])


BUILD_MART_ROW_COUNTS = _mart_counts(
    d.DIM_CALENDAR, d.DIM_SALES_TERRITORY, d.DIM_CUSTOMER, f.FACT_SALES
)

BUILD_MART_MAIN_VARIANT_ROW_COUNTS = _mart_counts(
    d.DIM_CALENDAR.replace("TIMESTAMP '2018-01-01'", "TIMESTAMP '2015-01-01'"),
    d.DIM_SALES_TERRITORY_MAIN,
    d.DIM_CUSTOMER_SKIP_NULL_NAMES,
    f.FACT_SALES_UPLIFT,
)

STAGE_SOURCE_SNAPSHOTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) AS staged_rows FROM {t}"
    for t in SOURCE_TABLES
)


def _fill_counts(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS staged_rows, count({c}) AS filled_rows FROM {table}"
        for c in columns
    )


STAGE_COLUMN_SUBSETS = "\nUNION ALL\n".join(_fill_counts(table, columns) for table, columns in STAGED_SUBSETS.items())
