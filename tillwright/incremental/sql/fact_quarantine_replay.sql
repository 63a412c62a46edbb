-- Quarantined lines looked up again in the updated dimensions.
-- uses: fact_order_quarantine, dim_customer_upsert, dim_product_upsert
SELECT
    l.row_id, l.order_id, l.customer_id, l.product_id, l.year, l.profit,
    c.customer_name, c.country, p.category, p.sub_category,
    c.customer_name IS NOT NULL AND p.category IS NOT NULL AS resolved
FROM fact_order_quarantine AS l
LEFT JOIN dim_customer_upsert AS c ON c.customer_id = l.customer_id
LEFT JOIN dim_product_upsert AS p ON p.product_id = l.product_id
