-- Total profit per order year and category.
-- uses: fact_order
SELECT
    year, category,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM fact_order
GROUP BY ALL
