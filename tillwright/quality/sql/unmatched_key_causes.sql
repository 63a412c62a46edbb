-- Why the ids on quarantined lines found no match.
-- uses: fact_order, dim_customer_quarantine
WITH sides AS (
    SELECT 'customer' AS side, customer_id AS key_value, profit FROM fact_order WHERE customer_name IS NULL
    UNION ALL SELECT 'product', product_id, profit FROM fact_order WHERE category IS NULL
), explained AS (
    SELECT *, CASE
        WHEN key_value IS NULL THEN 'null_key'
        WHEN side = 'product' AND key_value IN (SELECT product_id FROM dim_product) THEN 'no_category'
        WHEN side = 'product' AND folded IN (SELECT upper(product_id) FROM dim_product) THEN 'spelling'
        WHEN side = 'customer' AND folded IN (SELECT customer_id FROM dim_customer) THEN 'spelling'
        WHEN side = 'customer' AND folded IN (SELECT customer_id FROM dim_customer_quarantine) THEN 'nameless'
        ELSE 'unknown'
    END AS cause
    FROM (SELECT *, upper(trim(key_value, ' ')) AS folded FROM sides)
)
SELECT
    side, key_value, cause,
    count(*) AS line_count,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM explained
GROUP BY ALL
