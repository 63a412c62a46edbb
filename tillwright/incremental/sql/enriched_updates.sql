-- Each distinct order update as a fact line.
-- uses: typed_updates, dim_customer, dim_product
SELECT l.*, c.customer_name, c.country, p.category, p.sub_category
FROM typed_updates AS l
LEFT JOIN dim_customer AS c ON c.customer_id = l.customer_id
LEFT JOIN dim_product AS p ON p.product_id = l.product_id
