-- The product dimension over the listings after the updates.
-- uses: listings
WITH winners AS (
    SELECT * EXCLUDE (update_id, changed_at)
    FROM (
        SELECT update_id, changed_at, trim(COLUMNS(* EXCLUDE (update_id, changed_at, received_at)), ' ')
        FROM product_updates
    )
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, state ORDER BY changed_at DESC, update_id DESC) = 1
), updated AS (
    FROM listings AS l ANTI JOIN winners AS w ON w.product_id = l.product_id AND w.state IS NOT DISTINCT FROM l.state
    UNION ALL FROM winners
)
SELECT *, nullif(count(product_id) OVER (PARTITION BY product_id), 0) AS listing_count
FROM updated
QUALIFY product_id IS NULL OR row_number() OVER (
    PARTITION BY product_id
    ORDER BY
        try_cast(regexp_extract(price_per_product, '^-?\d+(\.\d+)?$') AS DOUBLE),
        category, sub_category, product_name, state, price_per_product
) = 1
