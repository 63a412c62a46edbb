-- The aggregate rebuilt from the merged fact, compared with the one before.
-- uses: aggregate_profit, fact_order_merge
WITH rebuilt AS (
    SELECT
        year, category, sub_category, customer_id, customer_name,
        round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
    FROM fact_order_merge
    GROUP BY ALL
)
SELECT *, true AS changed FROM (FROM rebuilt EXCEPT FROM aggregate_profit)
UNION ALL
SELECT *, false FROM (FROM rebuilt INTERSECT FROM aggregate_profit)
