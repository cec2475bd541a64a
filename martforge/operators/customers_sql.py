"""Reference SQL (DuckDB dialect) for the customer reports."""

from __future__ import annotations

from martforge.operators.analytics_sql import CUSTOMER_ORDER_HISTORY_BODY
from martforge.operators.facts_sql import with_mart

CUSTOMER_SALES_CONCENTRATION = with_mart(f"""
, h AS ({CUSTOMER_ORDER_HISTORY_BODY})
SELECT customer_id, net_spend, rank() OVER (ORDER BY net_spend DESC) AS spend_rank,
       CAST(sum(net_spend) OVER (ORDER BY net_spend DESC RANGE UNBOUNDED PRECEDING) AS DOUBLE)
         / nullif(CAST(sum(net_spend) OVER () AS DOUBLE), 0) AS cumulative_share
FROM h
""")

CUSTOMER_COHORT_RETENTION = with_mart("""
, o AS (SELECT customer_id, total_amount,
               CAST(date_trunc('month', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month
        FROM fact_sales_summary),
c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(29,4)) AS net_sales,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM o JOIN c USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
""")
