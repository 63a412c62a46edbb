-- Profit by year, category and sub-category, with subtotals.
-- uses: fact_order
SELECT
    (3 - grouping(year) - grouping(category) - grouping(sub_category))::INTEGER AS depth,
    year, category, sub_category,
    count(*) AS line_count,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM fact_order
GROUP BY ROLLUP (year, category, sub_category)
HAVING count(*) > 0
