-- The spread of listings of each repeated product id.
-- uses: dim_product_quarantine, dim_product_text_price_order
WITH spread AS (
    SELECT
        product_id,
        count(*) AS row_count,
        count(DISTINCT state) AS state_count,
        count(DISTINCT category) AS category_count,
        min(price) AS min_price,
        max(price) AS max_price,
        count(*) - count(price) AS unreadable_prices
    FROM (
        SELECT *, try_cast(regexp_extract(price_per_product, '^-?\d+(\.\d+)?$') AS DOUBLE) AS price
        FROM dim_product_quarantine
    )
    GROUP BY product_id
)
SELECT
    spread.*,
    min_price IS NOT NULL
    AND try_cast(regexp_extract(price_per_product, '^-?\d+(\.\d+)?$') AS DOUBLE) IS DISTINCT FROM min_price
        AS text_order_differs
FROM spread
JOIN dim_product_text_price_order USING (product_id)
