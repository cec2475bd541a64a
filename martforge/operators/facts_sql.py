"""Reference SQL (DuckDB dialect) for the current-version tables and the facts.

Each constant states, over the source tables registered as views under their own
names, what the operator of the same name returns. Tests run these in DuckDB
and compare them with the Spark operators.
"""

from __future__ import annotations

CURRENT_ORDER_HEADERS = """
SELECT sales_order_id, revision_number, order_date, due_date, ship_date, status,
       online_order_flag, customer_id, sales_person_id, territory_id, ship_method_id,
       purchase_order_number, comment, modified_date
FROM sales_order_header
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1
"""

CURRENT_ORDER_LINES = """
SELECT sales_order_id, sales_order_detail_id, carrier_tracking_number, order_qty, product_id,
       special_offer_id, unit_price, unit_price_discount, line_total, modified_date
FROM sales_order_detail
QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date DESC) = 1
"""


def fact_sales_sql(
    end_year: int = 2018, uplift: bool = False, money_line_total: bool = False, match_day: bool = False
) -> str:
    """Line fact over a calendar from 2011-01-01 up to 1 January of end_year."""
    sign = "+" if uplift else "-"
    line_total = "CAST(round(l.line_total, 4) AS DECIMAL(19,4))" if money_line_total else "l.line_total"
    midnight = "" if match_day else "AND h.order_date = CAST(CAST(h.order_date AS DATE) AS TIMESTAMP)"
    return f"""
SELECT l.sales_order_id,
       row_number() OVER (PARTITION BY l.sales_order_id ORDER BY l.sales_order_detail_id) AS line_item,
       CAST(strftime(h.order_date, '%Y%m%d') AS INTEGER) AS date_key,
       h.online_order_flag, h.customer_id,
       CAST(coalesce(h.sales_person_id, -99) AS BIGINT) AS sales_person_id,
       h.territory_id, h.ship_method_id, l.product_id, l.special_offer_id,
       CAST(datediff('day', CAST(h.order_date AS DATE), CAST(h.ship_date AS DATE)) AS INTEGER) AS days_to_ship,
       l.order_qty, l.unit_price, l.unit_price_discount,
       CAST(round(CAST(l.order_qty AS DECIMAL(10,0)) * l.unit_price
                  * (CAST(1 AS DECIMAL(1,0)) {sign} l.unit_price_discount), 4) AS DECIMAL(19,4)) AS sub_total,
       {line_total} AS line_total
FROM ({CURRENT_ORDER_LINES}) l
JOIN ({CURRENT_ORDER_HEADERS}) h ON l.sales_order_id = h.sales_order_id
WHERE h.order_date >= TIMESTAMP '2011-01-01' AND h.order_date < TIMESTAMP '{end_year}-01-01'
  {midnight}
"""


FACT_SALES = fact_sales_sql()

FACT_SALES_UPLIFT = fact_sales_sql(end_year=2015, uplift=True, money_line_total=True)

FACT_SALES_MATCH_DAY = fact_sales_sql(match_day=True)

FACT_SALES_SUMMARY = f"""
SELECT sales_order_id, date_key, online_order_flag, customer_id, sales_person_id, territory_id,
       ship_method_id, max(line_item) AS line_item_cnt,
       CAST(sum(sub_total) AS DECIMAL(29,4)) AS total_amount
FROM ({FACT_SALES})
GROUP BY sales_order_id, date_key, online_order_flag, customer_id, sales_person_id, territory_id,
         ship_method_id
"""


def with_mart(body: str) -> str:
    """Wraps a query over `fact_sales` and `fact_sales_summary` with their definitions."""
    return f"WITH fact_sales AS ({FACT_SALES}), fact_sales_summary AS ({FACT_SALES_SUMMARY})\n{body}"
