"""Reference SQL (DuckDB dialect) for the calendar and the dimensions."""

from __future__ import annotations

DIM_CALENDAR = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       d AS date,
       CAST(day(d) AS INTEGER) AS day_of_month,
       strftime(d, '%A') AS day_name,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       CAST(weekofyear(d) AS INTEGER) AS iso_week,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name,
       left(strftime(d, '%B'), 3) AS month_abbrev,
       CAST(quarter(d) AS INTEGER) AS quarter,
       'Q' || quarter(d) AS qtr,
       CAST(year(d) AS INTEGER) AS year,
       CAST(date_trunc('month', d) AS DATE) AS first_of_month,
       make_date(CAST(year(d) AS INTEGER), 12, 31) AS last_of_year,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(TIMESTAMP '2011-01-01', TIMESTAMP '2018-01-01', INTERVAL 1 DAY))
"""

_PRODUCT_SELECT = """
SELECT p.product_id AS product_key, c.category_id, c.name AS category,
       s.subcategory_id, s.name AS subcategory, p.product_id, p.name AS product_name,
       p.product_number,
       CASE WHEN p.subcategory_id IS NULL THEN 'Y' ELSE 'N' END AS orphan_flag
FROM product p
"""

DIM_PRODUCT = _PRODUCT_SELECT + """
JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
JOIN product_category c ON s.category_id = c.category_id
"""

DIM_PRODUCT_WITH_ORPHANS = _PRODUCT_SELECT + """
LEFT JOIN product_subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN product_category c ON s.category_id = c.category_id
"""

DIM_CHANNEL = """
SELECT online_order_flag,
       CASE WHEN NOT online_order_flag THEN 'Retail' ELSE 'Online' END AS channel
FROM (SELECT DISTINCT online_order_flag FROM sales_order_header)
"""

DIM_SALES_TERRITORY = """
SELECT territory_id, name AS sales_territory, country_code,
       CASE country_code
            WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'FR' THEN 'France'
            WHEN 'DE' THEN 'Germany' WHEN 'AU' THEN 'Australia' WHEN 'GB' THEN 'Great Britain'
            ELSE 'Error' END AS sales_country,
       sales_group
FROM sales_territory
"""

DIM_SALES_TERRITORY_MAIN = """
SELECT territory_id, name AS sales_territory, country_code,
       CASE country_code
            WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'FR' THEN 'France'
            WHEN 'DE' THEN 'Germany' WHEN 'AU' THEN 'Australia' WHEN 'GB' THEN 'United Kindom'
            ELSE NULL END AS sales_country,
       sales_group
FROM sales_territory
"""


def _customer(name_expr: str) -> str:
    return f"""
SELECT c.customer_id,
       CASE WHEN p.entity_id IS NULL THEN 'NA' ELSE p.person_type END AS person_type,
       CASE WHEN s.entity_id IS NOT NULL THEN c.store_id ELSE c.person_id END AS sold_to_id,
       CASE WHEN s.entity_id IS NOT NULL THEN s.name ELSE {name_expr} END AS sold_to_name,
       CAST(CASE WHEN s.entity_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS store_flag
FROM sales_customer c
LEFT JOIN person p ON c.person_id = p.entity_id
LEFT JOIN retail_store s ON c.store_id = s.entity_id
"""


DIM_CUSTOMER = _customer("p.first_name || ' ' || p.last_name")

DIM_CUSTOMER_SKIP_NULL_NAMES = _customer("coalesce(concat_ws(' ', p.first_name, p.last_name), '')")

DIM_SALES_PERSON = """
SELECT sp.entity_id AS sales_person_id, p.first_name || ' ' || p.last_name AS sales_person,
       p.person_type
FROM sales_person sp JOIN person p ON sp.entity_id = p.entity_id
WHERE sp.entity_id <> -99
UNION ALL
SELECT CAST(-99 AS BIGINT), 'No SalesPerson', 'NS'
"""

DIM_SPECIAL_OFFER = """
SELECT special_offer_id, description, discount_pct, type AS offer_type, category AS offer_category,
       CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date, min_qty, max_qty
FROM special_offer
"""

DIM_SHIP_METHOD = "SELECT ship_method_id, name AS ship_method FROM ship_method"
