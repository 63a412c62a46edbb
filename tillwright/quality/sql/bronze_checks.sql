-- The rules of the three raw tables.
SELECT *, (observed > 0) = starts_with(rule, 'has_') AS passed, true AS blocking
FROM (
    SELECT 'orders' AS table_name, 'has_rows' AS rule, count(*) AS observed FROM raw_orders
    UNION ALL SELECT 'orders', 'null_customer_id', count(*) FROM raw_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'orders', 'null_product_id', count(*) FROM raw_orders WHERE product_id IS NULL
    UNION ALL SELECT 'customers', 'has_rows', count(*) FROM raw_customers
    UNION ALL SELECT 'products', 'has_rows', count(*) FROM raw_products
)
