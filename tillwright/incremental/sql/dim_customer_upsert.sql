-- The customer dimension after the updates.
-- uses: dim_customer, winning_customer_updates
WITH winners AS (SELECT * EXCLUDE update_id FROM winning_customer_updates)
SELECT *, 'kept' AS action FROM dim_customer ANTI JOIN winners USING (customer_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN dim_customer USING (customer_id)
UNION ALL
SELECT w.*, CASE WHEN w IS NOT DISTINCT FROM d THEN 'unchanged' ELSE 'updated' END
FROM winners AS w
JOIN dim_customer AS d ON d.customer_id = w.customer_id
