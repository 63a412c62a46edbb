-- Lines, quarantined lines and profit per aggregate group, after all three feeds.
-- uses: fact_order_merge, dim_customer_upsert, dim_product_upsert
SELECT
    year, p.category, p.sub_category, l.customer_id, c.customer_name, c.country,
    count(*) AS line_count,
    count(*) FILTER (c.customer_name IS NULL OR p.category IS NULL) AS quarantined_lines,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM fact_order_merge AS l
LEFT JOIN dim_customer_upsert AS c ON c.customer_id = l.customer_id
LEFT JOIN dim_product_upsert AS p ON p.product_id = l.product_id
GROUP BY ALL
