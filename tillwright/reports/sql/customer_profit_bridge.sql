-- Each year's customers and profit by whether they are new, retained, returning or lapsed.
-- uses: fact_order
WITH active AS (
    SELECT customer_id, year AS active_in, sum(profit::DECIMAL(38, 4)) AS profit
    FROM fact_order
    WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), seen_from AS (
    SELECT *, unnest(generate_series(min(active_in) OVER (), max(active_in) OVER ()))::INTEGER AS year FROM active
), statuses AS (
    SELECT
        year,
        CASE
            WHEN min(active_in) = year THEN 'new'
            WHEN bool_or(active_in = year) AND bool_or(active_in = year - 1) THEN 'retained'
            WHEN bool_or(active_in = year) THEN 'returning'
            WHEN bool_or(active_in = year - 1) THEN 'lapsed'
        END AS status,
        sum(profit) FILTER (active_in = year) AS this_year,
        sum(profit) FILTER (active_in = year - 1) AS last_year
    FROM seen_from
    GROUP BY customer_id, year
)
SELECT
    year,
    status,
    count(*) AS customer_count,
    round(coalesce(sum(this_year), 0), 2)::DOUBLE AS total_profit,
    round(coalesce(sum(last_year), 0), 2)::DOUBLE AS prior_profit
FROM statuses
WHERE status IS NOT NULL
GROUP BY ALL
