-- How each refresh task ends: skipped if any task before it broke a rule, else by its own rules.
-- uses: bronze_checks, dim_customer_checks, dim_product_checks, fact_order_checks, aggregate_profit_checks
WITH tasks (task, earlier_tasks) AS (VALUES
    ('bronze_orders', NULL),
    ('bronze_customers', NULL),
    ('bronze_products', NULL),
    ('silver_dim_customer', 'bronze_customers'),
    ('silver_dim_product', 'bronze_products'),
    ('gold_fact_order', 'bronze|silver'),
    ('gold_aggregate_profit', 'bronze|silver|gold_fact_order'),
    ('insights', 'bronze|silver|gold')
), findings AS (
    SELECT 'bronze_' || table_name AS task, rule, passed, blocking FROM bronze_checks
    UNION ALL SELECT 'silver_dim_customer', rule, passed, blocking FROM dim_customer_checks
    UNION ALL SELECT 'silver_dim_product', rule, passed, blocking FROM dim_product_checks
    UNION ALL SELECT 'gold_fact_order', rule, passed, blocking FROM fact_order_checks
    UNION ALL SELECT 'gold_aggregate_profit', rule, passed, blocking FROM aggregate_profit_checks
), broken AS (
    SELECT task, string_agg(rule, ',' ORDER BY rule) AS rules FROM findings WHERE blocking AND NOT passed GROUP BY task
), judged AS (
    SELECT task, rules, CASE
        WHEN EXISTS (FROM broken AS b WHERE regexp_matches(b.task, earlier_tasks)) THEN 'skipped'
        WHEN rules IS NOT NULL THEN 'failed'
        ELSE 'passed'
    END AS status
    FROM tasks
    LEFT JOIN broken USING (task)
)
SELECT task, status, CASE WHEN status = 'failed' THEN rules END AS failed_rules FROM judged
