"""Reference SQL (DuckDB dialect) for the streamed rollups' final results."""

from __future__ import annotations

from martforge.operators.facts_sql import CURRENT_ORDER_HEADERS, CURRENT_ORDER_LINES

STREAM_DAILY_SALES = f"""
SELECT CAST(h.order_date AS DATE) AS order_day, count(DISTINCT h.sales_order_id) AS order_cnt,
       count(*) AS line_cnt, CAST(sum(l.line_total) AS DECIMAL(38,6)) AS sales_amount
FROM ({CURRENT_ORDER_LINES}) l JOIN ({CURRENT_ORDER_HEADERS}) h ON l.sales_order_id = h.sales_order_id
GROUP BY 1
"""

STREAM_ORDERS_PER_MONTH = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS order_cnt
FROM ({CURRENT_ORDER_HEADERS})
GROUP BY 1, 2
"""
