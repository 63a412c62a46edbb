-- Days from order to shipment per year and ship mode.
-- uses: typed_lines
WITH modes AS (
    SELECT
        year, ship_mode,
        count(*) AS line_count,
        count(*) FILTER (ship_date >= order_date) AS timed_lines,
        list_sort(list((ship_date - order_date)::INTEGER) FILTER (ship_date >= order_date)) AS delays
    FROM typed_lines
    GROUP BY ALL
)
SELECT
    * EXCLUDE delays,
    list_avg(delays) AS mean_days,
    delays[(timed_lines + 1) // 2] AS median_days,
    delays[(95 * timed_lines + 99) // 100] AS p95_days,
    delays[-1] AS max_days
FROM modes
