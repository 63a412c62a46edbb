-- The products whose lines add up to a loss.
-- uses: dim_product
SELECT
    l.product_id, product_name, category, sub_category,
    count(*) AS line_count,
    count(*) FILTER (profit < 0) AS loss_lines,
    avg(discount) FILTER (discount BETWEEN 0 AND 1) AS mean_discount,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM raw_orders AS l
LEFT JOIN dim_product USING (product_id)
WHERE l.product_id IS NOT NULL
GROUP BY ALL
HAVING total_profit < 0
