-- Buyers, orders, revenue, profit and margin per year and market.
-- uses: typed_lines, dim_customer
SELECT *, total_profit / nullif(revenue, 0) AS margin
FROM (
    SELECT
        year, country, region, segment,
        count(DISTINCT l.customer_id) AS customer_count,
        count(DISTINCT order_id) AS order_count,
        round(sum(price::DECIMAL(38, 4)), 2)::DOUBLE AS revenue,
        round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
    FROM typed_lines AS l
    LEFT JOIN dim_customer USING (customer_id)
    GROUP BY ALL
)
