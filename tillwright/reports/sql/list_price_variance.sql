-- What each product was sold for, against its list price in the buyer's state.
-- uses: listings, dim_customer
WITH priced AS (
    SELECT product_id, state, try_cast(regexp_extract(price_per_product, '^-?\d+(\.\d+)?$') AS DOUBLE) AS amount
    FROM listings
    WHERE amount > 0
), lines AS (
    SELECT
        l.*,
        (SELECT min(amount) FROM priced AS p WHERE p.product_id = l.product_id AND p.state = c.state) AS in_state,
        (SELECT min(amount) FROM priced AS p WHERE p.product_id = l.product_id) AS anywhere
    FROM raw_orders AS l
    LEFT JOIN dim_customer AS c USING (customer_id)
    WHERE quantity > 0 AND price >= 0 AND discount BETWEEN 0 AND 1
)
SELECT
    product_id,
    count(*) AS line_count,
    count(in_state) AS state_priced_lines,
    sum(price) AS charged,
    sum(coalesce(in_state, anywhere) * quantity * (1 - discount)) AS expected,
    charged / nullif(expected, 0) AS charged_ratio
FROM lines
WHERE anywhere IS NOT NULL
GROUP BY product_id
