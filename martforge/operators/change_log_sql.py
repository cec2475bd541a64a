"""Reference SQL (DuckDB dialect) for the change log of orders and lines."""

from __future__ import annotations


def _changes(entity: str, table: str, key: str, version: str, values: dict[str, str]) -> str:
    texts = ", ".join(f"{text} AS {name}" for name, text in values.items())
    return f"""
SELECT '{entity}' AS entity, id AS entity_id, CAST(number AS INTEGER) AS version, column_name, changed_at, old_value, new_value
FROM (SELECT *, row_number() OVER w AS number, lag(new_value) OVER w AS old_value
      FROM (SELECT DISTINCT {key} AS id, {version} AS ordering, modified_date AS changed_at, {texts} FROM {table})
      UNPIVOT INCLUDE NULLS (new_value FOR column_name IN ({", ".join(values)}))
      WINDOW w AS (PARTITION BY id, column_name ORDER BY ordering))
WHERE number > 1 AND old_value IS DISTINCT FROM new_value
"""


def _texts(columns: str) -> dict[str, str]:
    return {c: f"CAST({c} AS VARCHAR)" for c in columns.split()}


def _times(columns: str) -> dict[str, str]:
    return {c: f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" for c in columns.split()}


ORDER_CHANGE_LOG = _changes(
    "order", "sales_order_header", "sales_order_id", "revision_number",
    _times("order_date due_date ship_date") | _texts(
        "status online_order_flag customer_id sales_person_id territory_id ship_method_id purchase_order_number comment"
    ),
) + "UNION ALL" + _changes(
    "line", "sales_order_detail", "sales_order_detail_id", "modified_date",
    _texts(
        "sales_order_id carrier_tracking_number order_qty product_id special_offer_id unit_price unit_price_discount line_total"
    ),
)
