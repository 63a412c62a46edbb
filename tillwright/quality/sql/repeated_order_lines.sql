-- Row ids on several lines, and the profit of their surplus copies.
WITH numbered AS (
    SELECT row_id, profit, row_number() OVER (PARTITION BY line) AS copy FROM raw_orders AS line
)
SELECT
    row_id,
    count(*) AS row_count,
    count(*) FILTER (copy = 1) AS distinct_rows,
    round(coalesce(sum(profit::DECIMAL(38, 4)) FILTER (copy > 1), 0), 2)::DOUBLE AS surplus_profit
FROM numbered
GROUP BY row_id
HAVING count(row_id) > 1
