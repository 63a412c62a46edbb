-- Every order line with the attributes of its customer and product.
-- uses: typed_lines, dim_customer, dim_product
SELECT l.*, c.customer_name, c.country, p.category, p.sub_category
FROM typed_lines AS l
LEFT JOIN dim_customer AS c ON c.customer_id = l.customer_id
LEFT JOIN dim_product AS p ON p.product_id = l.product_id
