-- Lines and profit per year and category once every order is at its newest version.
-- uses: fact_order_merge
SELECT year, category, count(*) AS line_count, round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM fact_order_merge
GROUP BY ALL
