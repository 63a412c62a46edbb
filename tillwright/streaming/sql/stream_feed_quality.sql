-- Deliveries, lines and faults of the order feed per hour of change.
-- uses: enriched_updates
SELECT
    changed_at::DATE AS change_date,
    hour(changed_at)::INTEGER AS change_hour,
    sum(deliveries)::BIGINT AS delivered_rows,
    count(*) AS line_count,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_lines,
    count(*) - count(order_id || customer_id || product_id) AS null_key_lines,
    count(*) FILTER ((ship_date >= order_date) IS NOT TRUE) AS bad_date_lines,
    count(*) FILTER (customer_name IS NULL OR category IS NULL) AS unmatched_lines
FROM enriched_updates
JOIN (SELECT update_id, count(*) AS deliveries FROM order_updates GROUP BY ALL) USING (update_id)
GROUP BY ALL
