-- Each raw order line with each blocking rule that it breaks.
WITH parsed AS (
    SELECT
        *,
        try_strptime(regexp_extract(order_date, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y') AS ordered,
        try_strptime(regexp_extract(ship_date, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y') AS shipped
    FROM raw_orders
), judged AS (
    SELECT
        row_id, order_id, customer_id, product_id, order_date, ship_date,
        order_id IS NULL AS null_order_id,
        customer_id IS NULL AS null_customer_id,
        product_id IS NULL AS null_product_id,
        ordered IS NULL AS null_order_date,
        shipped IS NULL AS null_ship_date,
        shipped < ordered AS ship_before_order
    FROM parsed
)
SELECT rule, row_id, order_id, customer_id, product_id, order_date, ship_date
FROM (UNPIVOT judged ON COLUMNS('^null_|_before_') INTO NAME rule VALUE broken)
WHERE broken
