-- Columns, rows and profit of the ten tables, built from the raw rows without gates.
-- uses: dim_customer_quarantine, dim_product_quarantine, fact_order_quarantine, aggregate_profit
SELECT table_name, column_count, row_count, round(profit, 2)::DOUBLE AS total_profit
FROM (
    SELECT 'bronze.orders', 11, count(*), sum(profit::DECIMAL(38, 4)) FROM raw_orders
    UNION ALL SELECT 'bronze.customers', 11, count(*), NULL FROM raw_customers
    UNION ALL SELECT 'bronze.products', 6, count(*), NULL FROM raw_products
    UNION ALL SELECT 'silver.dim_customer', 11, count(*), NULL FROM dim_customer
    UNION ALL SELECT 'silver.dim_customer_quarantine', 11, count(*), NULL FROM dim_customer_quarantine
    UNION ALL SELECT 'silver.dim_product', 6, count(*), NULL FROM dim_product
    UNION ALL SELECT 'silver.dim_product_quarantine', 6, count(*), NULL FROM dim_product_quarantine
    UNION ALL SELECT 'gold.fact_order', 17, count(*), sum(profit::DECIMAL(38, 4)) FROM fact_order
    UNION ALL SELECT 'gold.fact_order_quarantine', 17, count(*), sum(profit::DECIMAL(38, 4)) FROM fact_order_quarantine
    UNION ALL SELECT 'gold.aggregate_profit', 6, count(*), sum(total_profit::DECIMAL(38, 4)) FROM aggregate_profit
) AS stored (table_name, column_count, row_count, profit)
