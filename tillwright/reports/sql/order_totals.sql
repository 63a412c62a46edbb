-- Lines added up to orders.
-- uses: typed_lines
SELECT
    order_id,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT customer_id) AS customer_count,
    min(order_date) AS order_date,
    max(ship_date) AS last_ship_date,
    sum(quantity)::BIGINT AS units,
    round(sum(price::DECIMAL(38, 4)), 2)::DOUBLE AS revenue,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM typed_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
