-- Each day's load of order updates, and whether it is sound enough to publish.
-- uses: typed_updates
WITH loads AS (
    SELECT
        received_at::DATE AS load_date,
        count(*) AS line_count,
        count(*) - count(order_id || customer_id || product_id) FILTER (ship_date >= order_date) AS bad_lines
    FROM typed_updates
    GROUP BY ALL
)
SELECT
    *,
    bad_lines = 0 AS published,
    coalesce(sum(line_count) FILTER (bad_lines = 0) OVER (ORDER BY load_date), 0)::BIGINT AS published_lines
FROM loads
