-- Order updates of unknown buyers, with the first customer record that came at most a week after them.
-- uses: dim_customer, usable_customer_updates
SELECT
    o.update_id, o.order_id, o.customer_id,
    c.update_id AS customer_update_id,
    c.customer_name,
    CASE WHEN c.update_id IS NOT NULL THEN
        greatest(0, (epoch_us(c.received_at) - epoch_us(o.received_at)) // 1000000)
    END AS wait_seconds
FROM (FROM order_updates ANTI JOIN dim_customer USING (customer_id) WHERE customer_id IS NOT NULL) AS o
LEFT JOIN usable_customer_updates AS c
    ON c.customer_id = o.customer_id AND c.received_at <= o.received_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY o.update_id ORDER BY c.received_at, c.update_id) = 1
