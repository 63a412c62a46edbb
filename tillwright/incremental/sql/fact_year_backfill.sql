-- The fact per year and category after 2023 has been rebuilt against the updated dimensions.
-- uses: fact_order, dim_customer_upsert, dim_product_upsert
WITH lines AS (
    SELECT year, profit, customer_name, category FROM fact_order WHERE year IS DISTINCT FROM 2023
    UNION ALL
    SELECT year, profit, c.customer_name, p.category
    FROM fact_order AS l
    LEFT JOIN dim_customer_upsert AS c ON c.customer_id = l.customer_id
    LEFT JOIN dim_product_upsert AS p ON p.product_id = l.product_id
    WHERE year = 2023
)
SELECT
    year,
    category,
    count(*) AS line_count,
    count(*) FILTER (customer_name IS NULL OR category IS NULL) AS unmatched_lines,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM lines
GROUP BY ALL
