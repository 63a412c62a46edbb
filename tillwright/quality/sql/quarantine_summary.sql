-- The size of each quarantine.
-- uses: dim_customer_quarantine, dim_product_quarantine, fact_order_quarantine
SELECT *
FROM (VALUES
    ('dim_customer_quarantine', 'Null or empty customer name', (SELECT count(*) FROM dim_customer_quarantine)),
    ('dim_product_quarantine', 'Duplicate product ID', (SELECT count(*) FROM dim_product_quarantine)),
    ('fact_order_quarantine', 'No matching customer or product', (SELECT count(*) FROM fact_order_quarantine))
) AS sizes (quarantine_table, reason, row_count)
