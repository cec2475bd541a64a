"""Reference SQL (DuckDB dialect): the line fact computed anew for the close of every month."""

from __future__ import annotations

from martforge.operators.facts_sql import with_mart

MONTH_CLOSE_RESTATEMENT = with_mart("""
, closes AS (
  SELECT CAST(c AS TIMESTAMP) AS closed_at FROM generate_series(DATE '2011-02-01', DATE '2018-01-01', INTERVAL 1 MONTH) g(c)),
h AS (
  SELECT closed_at, sales_order_id, order_date FROM closes JOIN sales_order_header ON modified_date < closed_at
  QUALIFY row_number() OVER (PARTITION BY closed_at, sales_order_id ORDER BY revision_number DESC) = 1),
own AS (
  SELECT * FROM h
  WHERE order_date >= closed_at - INTERVAL 1 MONTH AND order_date < closed_at
    AND order_date = CAST(CAST(order_date AS DATE) AS TIMESTAMP)),
l AS (
  SELECT closed_at, sales_order_id,
         round(CAST(order_qty AS DECIMAL(10,0)) * unit_price * (1 - unit_price_discount), 4) AS amount
  FROM closes JOIN sales_order_detail ON modified_date < closed_at
  QUALIFY row_number() OVER (PARTITION BY closed_at, sales_order_detail_id ORDER BY modified_date DESC) = 1),
then_known AS (
  SELECT year(order_date) AS year, month(order_date) AS month, count(DISTINCT sales_order_id) AS orders, sum(amount) AS sales
  FROM own JOIN l USING (closed_at, sales_order_id) GROUP BY 1, 2),
now_known AS (
  SELECT date_key // 10000 AS year, date_key // 100 % 100 AS month, count(DISTINCT sales_order_id) AS orders,
         sum(sub_total) AS sales
  FROM fact_sales GROUP BY 1, 2)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       coalesce(t.orders, 0) AS orders_at_close, coalesce(n.orders, 0) AS orders_now,
       CAST(coalesce(t.sales, 0) AS DECIMAL(29,4)) AS sales_at_close, CAST(coalesce(n.sales, 0) AS DECIMAL(29,4)) AS sales_now,
       CAST(coalesce(n.sales, 0) AS DECIMAL(29,4)) - CAST(coalesce(t.sales, 0) AS DECIMAL(29,4)) AS restated
FROM then_known t FULL JOIN now_known n USING (year, month)
""")
