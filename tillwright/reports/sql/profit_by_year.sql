-- Total profit per order year.
-- uses: typed_lines
SELECT
    year,
    round(sum(profit::DECIMAL(38, 4)), 2)::DOUBLE AS total_profit
FROM typed_lines
GROUP BY ALL
