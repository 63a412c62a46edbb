-- Every customer row that has a name, cleaned.
-- uses: prepared_customers
SELECT * REPLACE (
    trim(regexp_replace(
        trim(regexp_replace(customer_name, '[^\p{L}[:space:]''-]', '', 'g'), '-'), '[[:space:]]+', ' ', 'g'
    ), ' ') AS customer_name,
    CASE WHEN NOT regexp_full_match(phone, '#ERROR!|-[0-9]+') THEN phone END AS phone
)
FROM prepared_customers
WHERE customer_name <> ''
