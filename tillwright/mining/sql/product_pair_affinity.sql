-- Pairs of products in at least two orders, with their lift.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM raw_orders WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
), pairs AS (
    SELECT
        a.product_id AS product_a,
        b.product_id AS product_b,
        count(*) AS pair_orders,
        a.product_orders AS orders_a,
        b.product_orders AS orders_b
    FROM contents AS a
    JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, pair_orders * (SELECT count(DISTINCT order_id) FROM contents) / (orders_a * orders_b) AS lift
FROM pairs
WHERE pair_orders >= 2
