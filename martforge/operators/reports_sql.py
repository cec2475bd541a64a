"""Reference SQL (DuckDB dialect) for the monthly order count and the product listings."""

from __future__ import annotations

from martforge.operators.facts_sql import CURRENT_ORDER_HEADERS

def orders_per_month_sql(year: int) -> str:
    return f"""
SELECT CAST(month(order_date) AS INTEGER) AS order_month, count(*) AS order_cnt
FROM ({CURRENT_ORDER_HEADERS})
WHERE order_date >= TIMESTAMP '{year}-01-01' AND order_date < TIMESTAMP '{year + 1}-01-01'
GROUP BY 1
"""


ORDERS_PER_MONTH_2014 = orders_per_month_sql(2014)

_PRODUCT_COLUMNS = """p.product_id, p.name, p.product_number, p.color, p.list_price, p.subcategory_id,
       p.sell_start_date, p.sell_end_date, p.modified_date"""

PRODUCT_CATEGORY_LISTING = f"""
SELECT p.product_id AS product_key, c.category_id AS category_key, c.name AS category_name,
       {_PRODUCT_COLUMNS}
FROM product p LEFT JOIN product_category c ON p.product_id = c.category_id
"""

PRODUCT_CATEGORY_LISTING_BY_CATEGORY = f"""
SELECT p.product_id AS product_key, c.category_id AS category_key, c.name AS category_name,
       {_PRODUCT_COLUMNS}
FROM product p
LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN product_category c ON s.category_id = c.category_id
"""

OPEN_ORDER_BACKLOG = """
WITH o AS (
  SELECT order_date::DATE AS placed, ship_date::DATE AS shipped, due_date::DATE AS due
  FROM (SELECT DISTINCT ON (sales_order_id) * FROM sales_order_header ORDER BY sales_order_id, revision_number DESC)
  WHERE coalesce(status, 0) NOT IN (3, 6)
), d AS (SELECT unnest(generate_series(DATE '2011-01-01', DATE '2017-12-31', INTERVAL 1 DAY))::DATE AS date)
SELECT d.date,
       count(*) FILTER (placed = d.date) AS placed_orders,
       count(*) FILTER (shipped = d.date) AS shipped_orders,
       count(*) FILTER (placed <= d.date AND (shipped IS NULL OR shipped > d.date)) AS open_orders,
       count(*) FILTER (placed <= d.date AND (shipped IS NULL OR shipped > d.date) AND due < d.date) AS overdue_orders
FROM d LEFT JOIN o ON true GROUP BY d.date
"""
