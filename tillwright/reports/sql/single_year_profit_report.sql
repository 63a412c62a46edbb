-- The year 2023 by month and category.
-- uses: fact_order
SELECT
    month(order_date)::INTEGER AS month,
    category,
    count(*) AS line_count,
    count(*) FILTER (customer_name IS NULL OR category IS NULL) AS unmatched_lines,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM fact_order
WHERE year = 2023
GROUP BY ALL
