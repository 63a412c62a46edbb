-- Fact lines without a customer name or a category.
-- uses: fact_order
SELECT * FROM fact_order WHERE customer_name IS NULL OR category IS NULL
