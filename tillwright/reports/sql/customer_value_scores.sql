-- Each buyer's scores from 1 to 5 for recency, frequency and profit.
-- uses: fact_order
WITH buyers AS (
    SELECT
        customer_id,
        (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count,
        coalesce(round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE, 0) AS total_profit
    FROM fact_order
    WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_profit) - 1) // count(*) OVER ())::INTEGER AS profit_score
FROM buyers
