-- The cheapest current listing of each product that has updates.
-- uses: dim_product_upsert
WITH named AS (
    SELECT trim(product_id, ' ') AS product_id, count(DISTINCT update_id) AS update_count
    FROM product_updates
    GROUP BY ALL
)
SELECT * FROM dim_product_upsert JOIN named USING (product_id)
