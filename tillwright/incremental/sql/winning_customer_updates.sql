-- The newest usable update of each customer.
-- uses: usable_customer_updates
SELECT * EXCLUDE (changed_at, received_at)
FROM usable_customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
