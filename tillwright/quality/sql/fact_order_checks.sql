-- The rules of the order fact.
-- uses: fact_order
WITH counts AS (
    SELECT
        count(*) AS has_rows,
        count(*) - count(order_id) AS null_order_id,
        count(*) - count(order_date) AS null_order_date,
        count(*) - count(ship_date) AS null_ship_date,
        count(*) FILTER (ship_date < order_date) AS ship_before_order,
        count(*) FILTER (year <> year(order_date)) AS year_mismatch,
        count(*) FILTER (profit_rounded <> round(profit::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE) AS rounding_mismatch,
        count(*) FILTER (profit < 0) AS has_losses,
        count(customer_name) AS has_names,
        count(category) AS has_categories
    FROM fact_order
)
SELECT *, (observed > 0) = starts_with(rule, 'has_') AS passed, rule <> 'has_losses' AS blocking
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE observed)
