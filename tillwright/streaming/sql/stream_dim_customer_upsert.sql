-- The updated customer dimension, with the update that each row came from.
-- uses: dim_customer_upsert, winning_customer_updates
SELECT d.* EXCLUDE action, w.update_id
FROM dim_customer_upsert AS d
LEFT JOIN winning_customer_updates AS w ON w.customer_id = d.customer_id
