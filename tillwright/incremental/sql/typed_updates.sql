-- Each distinct order update with parsed dates, the order year and rounded profit.
SELECT
    *,
    year(order_date)::INTEGER AS year,
    round(profit::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS profit_rounded
FROM (
    SELECT * REPLACE (
        try_strptime(regexp_extract(order_date, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS order_date,
        try_strptime(regexp_extract(ship_date, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS ship_date
    )
    FROM (SELECT DISTINCT * FROM order_updates)
)
