-- Each customer attribute that differs after the updates.
-- uses: dim_customer, dim_customer_upsert
WITH old_cells AS (
    FROM dim_customer UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE customer_id)))
), new_cells AS (
    FROM dim_customer_upsert
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id, action))))
)
SELECT customer_id, column_name, old_value, new_value, action = 'inserted' AS is_new
FROM new_cells
LEFT JOIN old_cells USING (customer_id, column_name)
WHERE customer_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
