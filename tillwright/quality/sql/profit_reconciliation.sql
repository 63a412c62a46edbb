-- The grand totals of the fact and the aggregate, compared.
-- uses: fact_order, aggregate_profit
WITH totals AS (
    SELECT
        (SELECT round(coalesce(sum(profit::DECIMAL(38, 4)), 0), 2) FROM fact_order) AS of_fact,
        (SELECT round(coalesce(sum(profit_rounded::DECIMAL(38, 4)), 0), 2) FROM fact_order) AS of_rounded,
        round(coalesce(sum(total_profit::DECIMAL(38, 4)), 0), 2) AS of_groups,
        count(*) AS group_count
    FROM aggregate_profit
)
SELECT
    of_fact::DOUBLE AS fact_total,
    of_rounded::DOUBLE AS rounded_lines_total,
    of_groups::DOUBLE AS aggregate_total,
    group_count,
    (of_groups - of_fact)::DOUBLE AS difference,
    of_groups = of_fact AS exact_match,
    abs(of_groups - of_fact) <= 0.005 * group_count AS reconciled
FROM totals
