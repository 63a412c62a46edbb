-- Profit per year and category before the updates, after order updates, and after product updates too.
-- uses: fact_order, fact_order_merge, dim_product_upsert
WITH versions AS (
    SELECT 1 AS step, year, category, profit FROM fact_order
    UNION ALL SELECT 2, year, category, profit FROM fact_order_merge
    UNION ALL SELECT 3, year, p.category, profit
    FROM fact_order_merge LEFT JOIN dim_product_upsert AS p USING (product_id)
), totals AS (
    SELECT
        year,
        category,
        round(coalesce(sum(profit::DECIMAL(38, 4)) FILTER (step = 1), 0), 2) AS reported,
        round(coalesce(sum(profit::DECIMAL(38, 4)) FILTER (step = 2), 0), 2) AS merged,
        round(coalesce(sum(profit::DECIMAL(38, 4)) FILTER (step = 3), 0), 2) AS refiled
    FROM versions
    GROUP BY ALL
)
SELECT
    year,
    category,
    reported::DOUBLE AS profit_before,
    merged::DOUBLE AS profit_after_orders,
    refiled::DOUBLE AS profit_after_products,
    (refiled - reported)::DOUBLE AS net_change
FROM totals
