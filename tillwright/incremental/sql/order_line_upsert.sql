-- Raw order lines after the newest update of each line has replaced it.
WITH winners AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at)
    FROM order_updates
    WHERE order_id IS NOT NULL AND row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, row_id ORDER BY changed_at DESC, update_id DESC) = 1
), different AS (
    FROM raw_orders EXCEPT FROM winners
)
SELECT *, 'kept' AS action FROM raw_orders ANTI JOIN winners USING (order_id, row_id)
UNION ALL
SELECT *, CASE
    WHEN EXISTS (FROM different AS d WHERE d.order_id = w.order_id AND d.row_id = w.row_id) THEN 'updated'
    WHEN EXISTS (FROM raw_orders AS r WHERE r.order_id = w.order_id AND r.row_id = w.row_id) THEN 'unchanged'
    ELSE 'inserted'
END
FROM winners AS w
