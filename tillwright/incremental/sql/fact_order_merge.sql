-- The fact with every updated order replaced by its newest version.
-- uses: fact_order, enriched_updates
SELECT * FROM fact_order ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at)
FROM enriched_updates
WHERE order_id IS NOT NULL
QUALIFY changed_at = max(changed_at) OVER (PARTITION BY order_id)
