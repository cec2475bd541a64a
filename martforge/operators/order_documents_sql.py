"""Reference SQL (DuckDB dialect) for the order documents, with one row per line of a document."""

from __future__ import annotations

from martforge.operators.dimensions_sql import (
    DIM_CUSTOMER,
    DIM_PRODUCT_WITH_ORPHANS,
    DIM_SALES_PERSON,
    DIM_SALES_TERRITORY,
)
from martforge.operators.facts_sql import with_mart

ORDER_DOCUMENT_LINES = with_mart(f"""
SELECT s.sales_order_id, CAST(strptime(CAST(s.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS order_date,
       CASE WHEN s.online_order_flag = false THEN 'Retail' ELSE 'Online' END AS channel,
       c.sold_to_name AS customer_name, p.sales_person, t.sales_country, m.name AS ship_method, s.total_amount,
       f.line_item, d.product_name, d.category, o.description AS offer, f.order_qty, f.sub_total
FROM fact_sales_summary s
JOIN fact_sales f ON f.sales_order_id = s.sales_order_id
LEFT JOIN ({DIM_CUSTOMER}) c ON c.customer_id = s.customer_id
LEFT JOIN ({DIM_SALES_PERSON}) p ON p.sales_person_id = s.sales_person_id
LEFT JOIN ({DIM_SALES_TERRITORY}) t ON t.territory_id = s.territory_id
LEFT JOIN ship_method m ON m.ship_method_id = s.ship_method_id
LEFT JOIN ({DIM_PRODUCT_WITH_ORPHANS}) d ON d.product_id = f.product_id
LEFT JOIN special_offer o ON o.special_offer_id = f.special_offer_id
""")
