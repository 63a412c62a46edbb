-- The rules of the profit aggregate.
-- uses: aggregate_profit, profit_reconciliation
WITH counts AS (
    SELECT
        count(*) AS has_rows,
        count(*) - count(DISTINCT (year, category, sub_category, customer_id)) AS duplicate_grain,
        count(*) FILTER (total_profit < 0) AS has_negative_totals,
        (SELECT count(*) FROM profit_reconciliation WHERE NOT reconciled) AS total_mismatch
    FROM aggregate_profit
)
SELECT *, (observed > 0) = starts_with(rule, 'has_') AS passed, rule <> 'has_negative_totals' AS blocking
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE observed)
