-- Every listing of a repeated product id.
-- uses: listings
SELECT * FROM listings QUALIFY count(product_id) OVER (PARTITION BY product_id) > 1
