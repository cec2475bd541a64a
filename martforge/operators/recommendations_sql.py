"""Reference SQL (DuckDB dialect) for the product recommendations."""

from __future__ import annotations

from martforge.operators.facts_sql import with_mart

RECOMMEND_PRODUCTS_2018 = with_mart("""
, bought AS (SELECT DISTINCT customer_id, product_id FROM fact_sales),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product_id AS one, b.product_id AS two, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
            FROM bought a JOIN bought b USING (customer_id)
            JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id GROUP BY 1, 2),
scores AS (SELECT b.customer_id, p.product_id, round(sum(s.similarity), 6) AS score
           FROM bought b JOIN pairs s ON s.one = b.product_id JOIN product p ON p.product_id = s.two
           WHERE p.sell_end_date IS NULL OR p.sell_end_date >= TIMESTAMP '2018-01-01' GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM scores ANTI JOIN bought USING (customer_id, product_id)
WHERE score > 0
QUALIFY rank <= 5
""")
