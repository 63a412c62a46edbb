-- Nulls, blanks, padding and distinct values of every column of the raw tables.
WITH order_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (price + 0 AS price, discount + 0 AS discount, profit + 0 AS profit) FROM raw_orders)
), cells AS (
    SELECT 'raw_orders' AS table_name, *
    FROM order_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_customers', *
    FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', *
    FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, column_name NOT IN ('row_id', 'quantity', 'price', 'discount', 'profit') AS is_text FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) END AS padded_count,
    CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM typed
GROUP BY table_name, column_name, is_text
