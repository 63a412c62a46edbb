-- Customers and products on no order line, with the lines that misspell them.
-- uses: dim_customer, dim_product
WITH members AS (
    SELECT 'customer' AS dimension, customer_id AS key_value, customer_name AS display_name FROM dim_customer
    UNION ALL SELECT 'product', product_id, product_name FROM dim_product
), mentions AS (
    SELECT 'customer' AS side, customer_id AS id FROM raw_orders
    UNION ALL SELECT 'product', product_id FROM raw_orders
)
SELECT dimension, key_value, display_name, count(id) AS misspelled_lines
FROM members
LEFT JOIN mentions ON side = dimension AND upper(trim(id, ' ')) = upper(trim(key_value, ' '))
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (id = key_value) = 0
