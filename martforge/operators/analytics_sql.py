"""Reference SQL (DuckDB dialect) for the analytical reports.

Written directly from each report's definition (brute-force windows and
self-joins where that is the plainest statement), independent of how the Spark
operators reduce the work.
"""

from __future__ import annotations

from martforge.operators.dimensions_sql import (
    DIM_CALENDAR,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALES_PERSON,
    DIM_SALES_TERRITORY,
)
from martforge.operators.facts_sql import with_mart

_YEAR = "CAST(date_key // 10000 AS INTEGER)"
_MONTH = "CAST(date_key // 100 % 100 AS INTEGER)"

CUSTOMER_ORDER_HISTORY_BODY = """
SELECT customer_id, min(date_key) AS first_order_key, max(date_key) AS last_order_key,
       count(*) AS order_cnt, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(29,4)) AS net_spend,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) / count(*) AS avg_order
FROM fact_sales_summary GROUP BY customer_id
"""

CUSTOMER_ORDER_HISTORY = with_mart(CUSTOMER_ORDER_HISTORY_BODY)

CUSTOMER_RFM_SCORES = with_mart(f"""
, h AS ({CUSTOMER_ORDER_HISTORY_BODY}),
b AS (
  SELECT customer_id,
         CAST(datediff('day', CAST(strptime(CAST(last_order_key AS VARCHAR), '%Y%m%d') AS DATE),
                       DATE '2018-01-01') AS INTEGER) AS recency_days,
         order_cnt AS frequency, net_spend AS monetary
  FROM h),
n AS (SELECT count(*) AS n FROM b),
w AS (
  SELECT customer_id, recency_days, frequency, monetary,
         rank() OVER (ORDER BY recency_days DESC) - 1 AS w_r,
         rank() OVER (ORDER BY frequency ASC) - 1 AS w_f,
         rank() OVER (ORDER BY monetary ASC) - 1 AS w_m
  FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * w_r) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * w_f) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * w_m) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * w_r) // n AS VARCHAR) || CAST(1 + (5 * w_f) // n AS VARCHAR)
         || CAST(1 + (5 * w_m) // n AS VARCHAR) AS rfm_code
FROM w, n
""")

REPEAT_PURCHASE_GAPS = with_mart("""
, o AS (SELECT customer_id, sales_order_id,
               CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
        FROM fact_sales_summary),
g AS (SELECT customer_id,
             datediff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d, sales_order_id), d) AS gap
      FROM o)
SELECT customer_id, count(*) AS order_cnt, count(*) - 1 AS gap_cnt, avg(gap) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, CAST(min(gap) AS INTEGER) AS min_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
""")

PRODUCT_PAIR_AFFINITY = with_mart("""
, b AS (SELECT DISTINCT sales_order_id, product_id FROM fact_sales),
n AS (SELECT count(DISTINCT sales_order_id) AS n FROM fact_sales),
np AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS a, y.product_id AS b2, count(*) AS c
          FROM b x JOIN b y ON x.sales_order_id = y.sales_order_id AND x.product_id < y.product_id
          GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT a AS product_a, b2 AS product_b, pairs.c AS pair_orders,
       pairs.c / CAST(na.c AS DOUBLE) AS confidence_ab,
       pairs.c / CAST(nb.c AS DOUBLE) AS confidence_ba,
       pairs.c * CAST(n.n AS DOUBLE) / (CAST(na.c AS DOUBLE) * nb.c) AS lift
FROM pairs JOIN np na ON na.product_id = a JOIN np nb ON nb.product_id = b2, n
""")

BASKET_SIZE_DISTRIBUTION = with_mart("""
SELECT line_item_cnt,
       count(*) FILTER (WHERE online_order_flag) AS online_orders,
       count(*) FILTER (WHERE NOT online_order_flag) AS retail_orders,
       count(*) FILTER (WHERE online_order_flag IS NULL) AS unknown_orders,
       count(*) AS all_orders
FROM fact_sales_summary GROUP BY line_item_cnt
""")

WEEKDAY_SALES_PROFILE = with_mart(f"""
, c AS ({DIM_CALENDAR})
SELECT c.day_of_week, c.day_name, count(*) AS order_cnt,
       CAST(sum(s.total_amount) AS DECIMAL(29,4)) AS net_sales, count(DISTINCT s.date_key) AS active_days
FROM fact_sales_summary s JOIN c ON s.date_key = c.date_key
GROUP BY c.day_of_week, c.day_name
""")

WEEKLY_SALES_BOTH_WEEK_NUMBERS = with_mart(f"""
, c AS ({DIM_CALENDAR}),
j AS (SELECT s.*, c.year, c.week_of_year, c.iso_week, CAST(isoyear(c.date) AS INTEGER) AS iso_year
      FROM fact_sales_summary s JOIN c ON s.date_key = c.date_key)
SELECT 'sunday' AS numbering, year AS week_year, week_of_year AS week, count(*) AS order_cnt,
       CAST(sum(total_amount) AS DECIMAL(29,4)) AS net_sales
FROM j GROUP BY year, week_of_year
UNION ALL
SELECT 'iso', iso_year, iso_week, count(*), CAST(sum(total_amount) AS DECIMAL(29,4))
FROM j GROUP BY iso_year, iso_week
""")

STORE_SALES_PERSON_COVERAGE = with_mart("""
, st AS (SELECT entity_id, sales_person_id FROM retail_store),
sc AS (SELECT c.customer_id, st.sales_person_id FROM sales_customer c JOIN st ON c.store_id = st.entity_id),
o AS (SELECT sc.sales_person_id, count(s.sales_order_id) AS orders, sum(s.total_amount) AS sales
      FROM sc LEFT JOIN fact_sales_summary s ON s.customer_id = sc.customer_id GROUP BY 1),
cc AS (SELECT sales_person_id, count(*) AS customer_cnt FROM sc GROUP BY 1),
stc AS (SELECT sales_person_id, count(*) AS store_cnt FROM st GROUP BY 1)
SELECT stc.sales_person_id, stc.store_cnt, coalesce(cc.customer_cnt, 0) AS customer_cnt,
       coalesce(o.orders, 0) AS order_cnt, CAST(coalesce(o.sales, 0) AS DECIMAL(29,4)) AS net_sales
FROM stc
LEFT JOIN cc ON cc.sales_person_id IS NOT DISTINCT FROM stc.sales_person_id
LEFT JOIN o ON o.sales_person_id IS NOT DISTINCT FROM stc.sales_person_id
""")

NEW_VS_RETURNING_CUSTOMERS = with_mart("""
, s AS (SELECT customer_id, date_key // 100 AS ym, total_amount FROM fact_sales_summary),
f AS (SELECT customer_id, min(date_key) // 100 AS first_ym FROM fact_sales_summary GROUP BY 1)
SELECT CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month,
       count(DISTINCT s.customer_id) FILTER (WHERE ym = f.first_ym) AS new_customers,
       count(DISTINCT s.customer_id) FILTER (WHERE ym <> f.first_ym) AS returning_customers,
       CAST(coalesce(sum(total_amount) FILTER (WHERE ym = f.first_ym), 0) AS DECIMAL(29,4)) AS new_sales,
       CAST(coalesce(sum(total_amount) FILTER (WHERE ym <> f.first_ym), 0) AS DECIMAL(29,4)) AS returning_sales
FROM s JOIN f ON s.customer_id = f.customer_id
GROUP BY ym
""")

DAILY_SALES_ZERO_FILLED = with_mart(f"""
, c AS ({DIM_CALENDAR}),
x AS (SELECT date_key, count(*) AS n, sum(total_amount) AS s FROM fact_sales_summary GROUP BY 1)
SELECT c.date, c.date_key, coalesce(x.n, 0) AS order_cnt,
       CAST(coalesce(x.s, 0) AS DECIMAL(29,4)) AS net_sales,
       avg(CAST(coalesce(x.s, 0) AS DOUBLE)) OVER (ORDER BY c.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS avg7_sales
FROM c LEFT JOIN x ON c.date_key = x.date_key
""")

MONTHLY_ACTIVE_CUSTOMERS = with_mart(f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, online_order_flag,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_cnt
FROM fact_sales_summary GROUP BY 1, 2, 3
""")

DISCOUNT_DEPTH_BY_CATEGORY = with_mart(f"""
, d AS ({DIM_PRODUCT}),
j AS (SELECT d.category_id, f.unit_price_discount,
             CAST(f.order_qty AS DECIMAL(10,0)) * f.unit_price AS gross,
             CAST(f.order_qty AS DECIMAL(10,0)) * f.unit_price * f.unit_price_discount AS disc
      FROM fact_sales f LEFT JOIN d ON f.product_id = d.product_id
      WHERE f.unit_price_discount IS NOT NULL)
SELECT category_id, count(*) AS line_cnt, count(*) FILTER (WHERE unit_price_discount > 0) AS discounted_lines,
       CAST(sum(gross) AS DECIMAL(29,4)) AS gross, CAST(sum(disc) AS DECIMAL(38,8)) AS discount_amount,
       CASE WHEN sum(gross) = 0 THEN NULL ELSE CAST(sum(disc) AS DOUBLE) / CAST(sum(gross) AS DOUBLE) END
         AS discount_rate
FROM j GROUP BY category_id
""")

TERRITORY_YEAR_OVER_YEAR = with_mart(f"""
, y AS (SELECT territory_id, {_YEAR} AS year,
               CAST(coalesce(sum(sub_total), 0) AS DECIMAL(29,4)) AS net_sales
        FROM fact_sales WHERE territory_id IS NOT NULL GROUP BY 1, 2)
SELECT a.territory_id, a.year, a.net_sales, b.net_sales AS prior_net_sales,
       CASE WHEN b.net_sales IS NULL OR b.net_sales = 0 THEN NULL
            ELSE CAST(a.net_sales AS DOUBLE) / CAST(b.net_sales AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON a.territory_id = b.territory_id AND b.year = a.year - 1
""")

TOP_PRODUCTS_PER_CATEGORY = with_mart(f"""
, d AS ({DIM_PRODUCT}),
p AS (SELECT d.category_id, d.category, f.product_id, d.product_name,
             CAST(coalesce(sum(f.sub_total), 0) AS DECIMAL(29,4)) AS net_sales
      FROM fact_sales f JOIN d ON f.product_id = d.product_id
      GROUP BY d.category_id, d.category, f.product_id, d.product_name)
SELECT category_id, category, product_id, product_name, net_sales,
       CAST(rank() OVER (PARTITION BY category_id ORDER BY net_sales DESC) AS INTEGER) AS sales_rank
FROM p QUALIFY sales_rank <= 5
""")

SALES_BY_COUNTRY_CHANNEL_MONTH = with_mart(f"""
, ch AS ({DIM_CHANNEL}), ter AS ({DIM_SALES_TERRITORY})
SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(f.date_key // 100 % 100 AS INTEGER) AS month,
       ter.sales_country, ch.channel, count(DISTINCT f.sales_order_id) AS order_cnt, count(*) AS line_cnt,
       CAST(sum(f.line_total) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(f.sub_total) AS DECIMAL(29,4)) AS total_sub_total
FROM fact_sales f
JOIN ch ON f.online_order_flag = ch.online_order_flag
JOIN ter ON f.territory_id = ter.territory_id
GROUP BY 1, 2, 3, 4
""")

SALES_BY_YEAR_QUARTER_GROUP = with_mart("""
SELECT CAST(f.date_key // 10000 AS INTEGER) AS year,
       CAST((f.date_key // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
       t.sales_group, count(DISTINCT f.sales_order_id) AS order_cnt,
       CAST(sum(f.sub_total) AS DECIMAL(29,4)) AS net_sales
FROM fact_sales f LEFT JOIN sales_territory t ON f.territory_id = t.territory_id
GROUP BY 1, 2, 3
""")

SALES_BY_PRODUCT_CATEGORY = with_mart(f"""
, d AS ({DIM_PRODUCT})
SELECT d.category_id, d.category, d.subcategory_id, d.subcategory, count(*) AS line_cnt,
       CAST(sum(f.order_qty) AS BIGINT) AS total_qty, CAST(sum(f.sub_total) AS DECIMAL(29,4)) AS net_sales
FROM fact_sales f LEFT JOIN d ON f.product_id = d.product_id
GROUP BY d.category_id, d.category, d.subcategory_id, d.subcategory
""")

SALES_ROLLUP_PRODUCT_HIERARCHY = with_mart(f"""
, d AS ({DIM_PRODUCT})
SELECT CASE grouping(d.category_id, d.subcategory_id) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
            ELSE 'all' END AS level,
       d.category_id, d.subcategory_id, count(*) AS line_cnt,
       CAST(sum(f.sub_total) AS DECIMAL(29,4)) AS net_sales
FROM fact_sales f JOIN d ON f.product_id = d.product_id
GROUP BY ROLLUP (d.category_id, d.subcategory_id)
""")

SALES_BY_CUSTOMER_TYPE = with_mart(f"""
, c AS ({DIM_CUSTOMER})
SELECT c.store_flag, c.person_type, count(DISTINCT s.customer_id) AS customer_cnt, count(*) AS order_cnt,
       CAST(sum(s.total_amount) AS DECIMAL(29,4)) AS net_sales
FROM fact_sales_summary s LEFT JOIN c ON s.customer_id = c.customer_id
GROUP BY c.store_flag, c.person_type
""")

SALES_BY_SALES_PERSON = with_mart(f"""
, d AS ({DIM_SALES_PERSON})
SELECT s.sales_person_id, d.sales_person, count(*) AS order_cnt,
       CAST(sum(s.total_amount) AS DECIMAL(29,4)) AS net_sales,
       CAST(sum(s.total_amount) AS DOUBLE) / count(s.total_amount) AS avg_order
FROM fact_sales_summary s LEFT JOIN d ON s.sales_person_id = d.sales_person_id
GROUP BY s.sales_person_id, d.sales_person
""")

SALES_BY_SPECIAL_OFFER = with_mart("""
SELECT f.special_offer_id, o.description, count(*) AS line_cnt, CAST(sum(f.order_qty) AS BIGINT) AS total_qty,
       CAST(sum(CAST(f.order_qty AS DECIMAL(10,0)) * f.unit_price) AS DECIMAL(29,4)) AS gross,
       CAST(sum(f.sub_total) AS DECIMAL(29,4)) AS net,
       CAST(sum(CAST(f.order_qty AS DECIMAL(10,0)) * f.unit_price) - sum(f.sub_total) AS DECIMAL(30,4))
         AS discount_amount
FROM fact_sales f LEFT JOIN special_offer o ON f.special_offer_id = o.special_offer_id
WHERE f.unit_price_discount IS NOT NULL
GROUP BY f.special_offer_id, o.description
""")

SHIP_METHOD_LEAD_TIME = with_mart("""
, o AS (SELECT DISTINCT sales_order_id, ship_method_id, days_to_ship FROM fact_sales)
SELECT o.ship_method_id, m.name AS ship_method, count(*) AS order_cnt, count(days_to_ship) AS shipped_cnt,
       avg(days_to_ship) AS avg_days, CAST(min(days_to_ship) AS INTEGER) AS min_days,
       CAST(max(days_to_ship) AS INTEGER) AS max_days
FROM o LEFT JOIN ship_method m ON o.ship_method_id = m.ship_method_id
GROUP BY o.ship_method_id, m.name
""")

MONTHLY_CHANNEL_PIVOT = with_mart(f"""
SELECT {_YEAR} AS year, {_MONTH} AS month,
       CAST(coalesce(sum(sub_total) FILTER (WHERE online_order_flag), 0) AS DECIMAL(29,4)) AS online_sales,
       CAST(coalesce(sum(sub_total) FILTER (WHERE NOT online_order_flag), 0) AS DECIMAL(29,4)) AS retail_sales,
       CAST(coalesce(sum(sub_total) FILTER (WHERE online_order_flag IS NULL), 0) AS DECIMAL(29,4))
         AS unknown_sales
FROM fact_sales GROUP BY 1, 2
""")

RUNNING_MONTHLY_REVENUE = with_mart(f"""
, m AS (SELECT {_YEAR} AS year, {_MONTH} AS month,
               CAST(coalesce(sum(sub_total), 0) AS DECIMAL(29,4)) AS month_sales
        FROM fact_sales GROUP BY 1, 2)
SELECT year, month, month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(38,4)) AS ytd_sales,
       CAST(sum(month_sales) OVER (ORDER BY year, month) AS DECIMAL(38,4)) AS running_sales
FROM m
""")

PRODUCT_PRICE_DRIFT = with_mart(f"""
, m AS (SELECT product_id, {_YEAR} AS year, {_MONTH} AS month, count(*) AS line_cnt,
               min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
        FROM fact_sales GROUP BY 1, 2, 3)
SELECT m.product_id, m.year, m.month, m.line_cnt, p.list_price, m.min_unit_price, m.max_unit_price,
       CASE WHEN p.list_price IS NULL OR p.list_price = 0 THEN NULL
            ELSE CAST(greatest(abs(m.min_unit_price - p.list_price), abs(m.max_unit_price - p.list_price))
                      AS DOUBLE) / CAST(p.list_price AS DOUBLE) END AS max_deviation
FROM m LEFT JOIN product p ON m.product_id = p.product_id
""")

SALES_PERSON_QUOTA_ATTAINMENT = with_mart(f"""
, y AS (SELECT sales_person_id, {_YEAR} AS year, count(*) AS order_cnt,
               CAST(coalesce(sum(total_amount), 0) AS DECIMAL(29,4)) AS net_sales
        FROM fact_sales_summary WHERE sales_person_id <> -99 GROUP BY 1, 2)
SELECT y.sales_person_id, y.year, y.order_cnt, y.net_sales, s.sales_quota,
       CASE WHEN s.sales_quota IS NULL OR s.sales_quota = 0 THEN NULL
            ELSE CAST(y.net_sales AS DOUBLE) / CAST(s.sales_quota AS DOUBLE) END AS attainment
FROM y LEFT JOIN sales_person s ON y.sales_person_id = s.entity_id
""")

OFFER_UPLIFT = with_mart("""
, w AS (SELECT special_offer_id, description, CAST(start_date AS DATE) AS b, CAST(end_date AS DATE) AS e FROM special_offer),
p AS (SELECT DISTINCT special_offer_id, product_id FROM fact_sales),
l AS (SELECT product_id, sub_total, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM fact_sales),
d AS (SELECT special_offer_id, CAST(count(*) FILTER (day BETWEEN b AND e) AS INTEGER) AS days_inside,
             CAST(count(*) FILTER (day NOT BETWEEN b AND e) AS INTEGER) AS days_outside
      FROM w, (SELECT CAST(c AS DATE) AS day FROM generate_series(DATE '2011-01-01', DATE '2017-12-31', INTERVAL 1 DAY) g(c))
      GROUP BY 1),
s AS (SELECT special_offer_id, count(DISTINCT product_id) AS product_cnt,
             count(*) FILTER (day BETWEEN b AND e) AS lines_inside, count(*) FILTER (day NOT BETWEEN b AND e) AS lines_outside,
             sum(sub_total) FILTER (day BETWEEN b AND e) AS net_inside,
             sum(sub_total) FILTER (day NOT BETWEEN b AND e) AS net_outside
      FROM w JOIN p USING (special_offer_id) JOIN l USING (product_id) GROUP BY 1)
SELECT special_offer_id, description, coalesce(product_cnt, 0) AS product_cnt, days_inside, days_outside,
       coalesce(lines_inside, 0) AS lines_inside, coalesce(lines_outside, 0) AS lines_outside,
       CAST(coalesce(net_inside, 0) AS DECIMAL(29,4)) AS net_inside, CAST(coalesce(net_outside, 0) AS DECIMAL(29,4)) AS net_outside,
       CASE WHEN days_inside > 0 AND days_outside > 0 AND net_outside <> 0
            THEN coalesce(net_inside, 0)::DOUBLE / days_inside / (net_outside::DOUBLE / days_outside) END AS uplift
FROM w JOIN d USING (special_offer_id) LEFT JOIN s USING (special_offer_id)
""")
