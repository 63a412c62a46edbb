-- The product dimension with prices compared as text.
-- uses: listings
SELECT *
FROM listings
QUALIFY product_id IS NULL OR row_number() OVER (
    PARTITION BY product_id
    ORDER BY price_per_product NULLS FIRST, category, sub_category, product_name, state
) = 1
