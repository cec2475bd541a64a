"""Reference SQL (DuckDB dialect) for the data-quality audits."""

from __future__ import annotations

from martforge.operators.facts_sql import CURRENT_ORDER_HEADERS, CURRENT_ORDER_LINES
from martforge.operators.quality import KEYED_TABLES, REFERENCES


def _reference_check(table: str, column: str, target: str, target_id: str) -> str:
    return f"""
SELECT '{table}.{column}' AS referring_column, count(r.{column}) AS checked_rows,
       count(*) FILTER (WHERE r.{column} IS NOT NULL AND t.k IS NULL) AS orphan_rows
FROM {table} r LEFT JOIN (SELECT DISTINCT {target_id} AS k FROM {target}) t ON r.{column} = t.k
"""


REFERENTIAL_INTEGRITY_AUDIT = "UNION ALL".join(
    _reference_check(*reference) for reference in REFERENCES
)


def _duplicates(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(r.{key} AS BIGINT) AS key_value, r.row_cnt, v.version_cnt
FROM (SELECT {key}, count(*) AS row_cnt FROM {table} GROUP BY {key} HAVING count(*) > 1) r
JOIN (SELECT {key}, count(*) AS version_cnt FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key}) v
  ON r.{key} = v.{key}
"""


DUPLICATE_KEY_REPORT = "UNION ALL".join(_duplicates(table, key) for table, key in KEYED_TABLES)

CALENDAR_DROP_AUDIT = f"""
WITH h AS ({CURRENT_ORDER_HEADERS}), l AS ({CURRENT_ORDER_LINES})
SELECT h.sales_order_id, h.order_date,
       CASE WHEN CAST(h.order_date AS DATE) < DATE '2011-01-01' THEN 'before_calendar'
            WHEN CAST(h.order_date AS DATE) > DATE '2017-12-31' THEN 'after_calendar'
            ELSE 'time_of_day' END AS reason,
       count(*) AS lines_lost, CAST(sum(l.line_total) AS DECIMAL(38,6)) AS amount_lost
FROM h JOIN l ON h.sales_order_id = l.sales_order_id
WHERE NOT (h.order_date >= TIMESTAMP '2011-01-01' AND h.order_date < TIMESTAMP '2018-01-01'
           AND h.order_date = CAST(CAST(h.order_date AS DATE) AS TIMESTAMP))
GROUP BY h.sales_order_id, h.order_date
"""

LINE_TOTAL_RECONCILIATION = f"""
WITH c AS (
  SELECT *, CAST(round(CAST(order_qty AS DECIMAL(10,0)) * unit_price
                       * (CAST(1 AS DECIMAL(1,0)) - unit_price_discount), 6) AS DECIMAL(38,6)) AS computed_total
  FROM ({CURRENT_ORDER_LINES}))
SELECT sales_order_detail_id, sales_order_id, line_total AS stored_total, computed_total,
       CAST(line_total - computed_total AS DECIMAL(38,6)) AS difference
FROM c
WHERE line_total IS NOT NULL AND computed_total IS NOT NULL AND line_total <> computed_total
"""

SPECIAL_OFFER_COMPLIANCE = f"""
WITH j AS (
  SELECT l.sales_order_detail_id, l.special_offer_id, l.order_qty, l.unit_price_discount,
         CAST(h.order_date AS DATE) AS d, o.start_date, o.end_date, o.min_qty, o.max_qty, o.discount_pct
  FROM ({CURRENT_ORDER_LINES}) l
  JOIN ({CURRENT_ORDER_HEADERS}) h ON l.sales_order_id = h.sales_order_id
  JOIN special_offer o ON l.special_offer_id = o.special_offer_id)
SELECT sales_order_detail_id, special_offer_id, 'outside_dates' AS rule FROM j
WHERE d < CAST(start_date AS DATE) OR d > CAST(end_date AS DATE)
UNION ALL
SELECT sales_order_detail_id, special_offer_id, 'below_min_qty' FROM j WHERE order_qty < min_qty
UNION ALL
SELECT sales_order_detail_id, special_offer_id, 'above_max_qty' FROM j
WHERE max_qty IS NOT NULL AND order_qty > max_qty
UNION ALL
SELECT sales_order_detail_id, special_offer_id, 'discount_differs' FROM j
WHERE unit_price_discount IS NOT NULL AND unit_price_discount <> discount_pct
"""

SHIP_DATE_ANOMALIES = f"""
WITH h AS (
  SELECT sales_order_id, status, ship_date, order_date,
         CAST(datediff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE)) AS INTEGER) AS days_to_ship
  FROM ({CURRENT_ORDER_HEADERS}))
SELECT sales_order_id, 'ship_before_order' AS anomaly, status, days_to_ship FROM h
WHERE CAST(ship_date AS DATE) < CAST(order_date AS DATE)
UNION ALL
SELECT sales_order_id, 'date_without_shipped_status', status, days_to_ship FROM h
WHERE ship_date IS NOT NULL AND status <> 5
UNION ALL
SELECT sales_order_id, 'shipped_without_date', status, days_to_ship FROM h
WHERE status = 5 AND ship_date IS NULL
"""

ORDERS_WITHOUT_SALES_PERSON = f"""
SELECT sales_order_id, order_date, online_order_flag, customer_id
FROM ({CURRENT_ORDER_HEADERS}) WHERE sales_person_id IS NULL
"""

CUSTOMERS_WITHOUT_PERSON = """
SELECT c.customer_id, c.person_id, c.store_id,
       coalesce(c.store_id IN (SELECT entity_id FROM retail_store), false) AS store_found
FROM sales_customer c
WHERE c.person_id IS NULL OR c.person_id NOT IN (SELECT entity_id FROM person)
"""

PERSON_DATA_QUALITY = """
SELECT entity_id, 'null_first_name' AS issue, person_type FROM person WHERE first_name IS NULL
UNION ALL
SELECT entity_id, 'null_last_name', person_type FROM person WHERE last_name IS NULL
UNION ALL
SELECT entity_id, 'padded_name', person_type FROM person
WHERE regexp_matches(first_name, '^\\s|\\s$') OR regexp_matches(last_name, '^\\s|\\s$')
UNION ALL
SELECT entity_id, 'untidy_type', person_type FROM person WHERE person_type <> upper(regexp_replace(person_type, '^\\s+|\\s+$', '', 'g'))
UNION ALL
SELECT entity_id, 'unknown_type', person_type FROM person
WHERE upper(regexp_replace(person_type, '^\\s+|\\s+$', '', 'g')) NOT IN ('IN', 'SC', 'SP', 'EM', 'VC', 'GC')
"""

_LABEL = """CASE {code}
            WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'FR' THEN 'France'
            WHEN 'DE' THEN 'Germany' WHEN 'AU' THEN 'Australia' WHEN 'GB' THEN 'Great Britain'
            ELSE NULL END"""

TERRITORY_CODE_AUDIT = f"""
SELECT territory_id, country_code, {_LABEL.format(code="country_code")} AS exact_label,
       {_LABEL.format(code="upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g'))")} AS tidy_label,
       ({_LABEL.format(code="country_code")}) IS NULL
         AND ({_LABEL.format(code="upper(regexp_replace(country_code, '^\\s+|\\s+$', '', 'g'))")}) IS NOT NULL AS needs_fix
FROM sales_territory
"""

LATE_ARRIVAL_PROFILE = """
WITH h AS (SELECT order_date, datediff('day', CAST(order_date AS DATE), CAST(modified_date AS DATE)) AS lag
           FROM sales_order_header)
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS change_rows, count(*) FILTER (WHERE lag > 30) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM h GROUP BY 1, 2
"""

QUARANTINE_ORDER_HEADERS = """
WITH h AS (
  SELECT h.*, c.customer_id IS NOT NULL AS customer_found, t.territory_id IS NOT NULL AS territory_found,
         m.ship_method_id IS NOT NULL AS ship_found
  FROM sales_order_header h
  LEFT JOIN (SELECT DISTINCT customer_id FROM sales_customer) c ON h.customer_id = c.customer_id
  LEFT JOIN (SELECT DISTINCT territory_id FROM sales_territory) t ON h.territory_id = t.territory_id
  LEFT JOIN (SELECT DISTINCT ship_method_id FROM ship_method) m ON h.ship_method_id = m.ship_method_id)
SELECT DISTINCT sales_order_id, revision_number, 'ship_before_order' AS rule FROM h WHERE ship_date < order_date
UNION
SELECT DISTINCT sales_order_id, revision_number, 'unknown_customer' FROM h WHERE NOT customer_found
UNION
SELECT DISTINCT sales_order_id, revision_number, 'unknown_territory' FROM h
WHERE territory_id IS NOT NULL AND NOT territory_found
UNION
SELECT DISTINCT sales_order_id, revision_number, 'unknown_ship_method' FROM h WHERE NOT ship_found
UNION
SELECT DISTINCT sales_order_id, revision_number, 'order_time_of_day' FROM h
WHERE order_date <> CAST(CAST(order_date AS DATE) AS TIMESTAMP)
"""

QUARANTINE_ORDER_LINES = """
WITH d AS (
  SELECT d.*, o.sales_order_id IS NOT NULL AS order_found, p.product_id IS NOT NULL AS product_found,
         s.special_offer_id IS NOT NULL AS offer_found,
         CAST(round(CAST(d.order_qty AS DECIMAL(10,0)) * d.unit_price
                    * (CAST(1 AS DECIMAL(1,0)) - d.unit_price_discount), 6) AS DECIMAL(38,6)) AS computed
  FROM sales_order_detail d
  LEFT JOIN (SELECT DISTINCT sales_order_id FROM sales_order_header) o ON d.sales_order_id = o.sales_order_id
  LEFT JOIN (SELECT DISTINCT product_id FROM product) p ON d.product_id = p.product_id
  LEFT JOIN (SELECT DISTINCT special_offer_id FROM special_offer) s ON d.special_offer_id = s.special_offer_id)
SELECT DISTINCT sales_order_detail_id, modified_date, 'missing_discount' AS rule FROM d
WHERE unit_price_discount IS NULL
UNION
SELECT DISTINCT sales_order_detail_id, modified_date, 'bad_quantity' FROM d WHERE order_qty < 1
UNION
SELECT DISTINCT sales_order_detail_id, modified_date, 'bad_price' FROM d WHERE unit_price <= 0
UNION
SELECT DISTINCT sales_order_detail_id, modified_date, 'orphan_line' FROM d WHERE NOT order_found
UNION
SELECT DISTINCT sales_order_detail_id, modified_date, 'unknown_product' FROM d WHERE NOT product_found
UNION
SELECT DISTINCT sales_order_detail_id, modified_date, 'unknown_offer' FROM d WHERE NOT offer_found
UNION
SELECT DISTINCT sales_order_detail_id, modified_date, 'line_total_mismatch' FROM d
WHERE line_total IS NOT NULL AND line_total <> computed
"""
