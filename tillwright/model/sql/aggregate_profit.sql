-- Total profit per year, category, sub-category and customer.
-- uses: fact_order
SELECT
    year, category, sub_category, customer_id, customer_name,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM fact_order
GROUP BY ALL
