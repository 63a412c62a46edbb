-- Results per sub-category and discount, marking the smallest discount that loses money.
-- uses: fact_order
WITH steps AS (
    SELECT
        category, sub_category, discount,
        count(*) AS line_count,
        count(*) FILTER (profit < 0) AS loss_lines,
        round(sum(price::DECIMAL(38, 4)), 2)::DOUBLE AS revenue,
        round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
    FROM fact_order
    GROUP BY ALL
)
SELECT *, coalesce(discount = min(discount) FILTER (total_profit < 0) OVER kind, false) AS first_loss
FROM steps
WINDOW kind AS (PARTITION BY category, sub_category)
