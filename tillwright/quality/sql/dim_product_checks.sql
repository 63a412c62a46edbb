-- The rules of the product dimension.
-- uses: dim_product, dim_product_quarantine
WITH lost AS (
    SELECT product_id FROM dim_product_quarantine EXCEPT SELECT product_id FROM dim_product
), counts AS (
    SELECT
        count(*) AS has_rows,
        count(*) - count(DISTINCT [product_id]) AS duplicate_id,
        (SELECT count(*) FROM dim_product_quarantine) AS has_quarantined_rows,
        (SELECT count(*) FROM lost) AS quarantined_id_missing
    FROM dim_product
)
SELECT *, (observed > 0) = starts_with(rule, 'has_') AS passed, rule <> 'has_quarantined_rows' AS blocking
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE observed)
