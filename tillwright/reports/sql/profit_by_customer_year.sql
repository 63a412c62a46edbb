-- Total profit per customer and order year.
-- uses: fact_order
SELECT
    customer_id, customer_name, year,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM fact_order
GROUP BY ALL
