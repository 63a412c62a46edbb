-- Customer ids with several cleaned rows, and the columns in which those differ.
-- uses: cleaned_customers
SELECT
    customer_id,
    count(*) AS row_count,
    count(DISTINCT cleaned) AS distinct_rows,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [customer_name]) > 1 THEN 'customer_name' END,
        CASE WHEN count(DISTINCT [email]) > 1 THEN 'email' END,
        CASE WHEN count(DISTINCT [phone]) > 1 THEN 'phone' END,
        CASE WHEN count(DISTINCT [address]) > 1 THEN 'address' END,
        CASE WHEN count(DISTINCT [segment]) > 1 THEN 'segment' END,
        CASE WHEN count(DISTINCT [country]) > 1 THEN 'country' END,
        CASE WHEN count(DISTINCT [city]) > 1 THEN 'city' END,
        CASE WHEN count(DISTINCT [state]) > 1 THEN 'state' END,
        CASE WHEN count(DISTINCT [postal_code]) > 1 THEN 'postal_code' END,
        CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END
    ) AS conflicting_columns
FROM cleaned_customers AS cleaned
GROUP BY customer_id
HAVING count(*) > 1
