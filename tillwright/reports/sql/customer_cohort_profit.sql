-- Activity and profit of each monthly cohort of first-time buyers.
-- uses: fact_order
WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_order
    WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
), cells AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers,
        sum(profit::DECIMAL(38, 4)) AS profit
    FROM lines
    GROUP BY ALL
)
SELECT
    cohort_month, months_since, cohort_size, active_customers,
    round(profit, 2)::DOUBLE AS total_profit,
    round(sum(profit) OVER (PARTITION BY cohort_month ORDER BY months_since), 2)::DOUBLE AS running_profit
FROM cells
JOIN sizes USING (cohort_month)
