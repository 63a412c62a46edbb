-- The running total of profit from the best customer to the worst.
-- uses: profit_by_customer
SELECT
    customer_id,
    total_profit,
    row_number() OVER ranking AS place,
    (sum(total_profit::DECIMAL(38, 2)) OVER ranking)::DOUBLE AS running_profit,
    running_profit / nullif(sum(total_profit::DECIMAL(38, 2)) OVER (), 0)::DOUBLE AS running_share
FROM profit_by_customer
WHERE customer_name IS NOT NULL AND total_profit IS NOT NULL
WINDOW ranking AS (ORDER BY total_profit DESC, customer_id)
