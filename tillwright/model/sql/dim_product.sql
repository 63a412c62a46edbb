-- The cheapest listing of each product, and every listing without an id.
-- uses: listings
SELECT *
FROM listings
QUALIFY product_id IS NULL OR row_number() OVER (
    PARTITION BY product_id
    ORDER BY
        try_cast(regexp_extract(price_per_product, '^-?\d+(\.\d+)?$') AS DOUBLE),
        category, sub_category, product_name, state, price_per_product
) = 1
