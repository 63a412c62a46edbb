-- The ten most profitable customers of each year and category.
-- uses: fact_order
WITH totals AS (
    SELECT year, category, customer_id, customer_name, round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
    FROM fact_order
    WHERE customer_name IS NOT NULL AND profit IS NOT NULL
    GROUP BY ALL
)
SELECT
    year, category,
    (row_number() OVER (PARTITION BY year, category ORDER BY total_profit DESC, customer_id))::INTEGER AS place,
    customer_id, customer_name, total_profit
FROM totals
QUALIFY place <= 10
