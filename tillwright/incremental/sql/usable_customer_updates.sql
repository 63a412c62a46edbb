-- The distinct customer updates that have an id and a name, cleaned.
SELECT * REPLACE (
    trim(regexp_replace(
        trim(regexp_replace(customer_name, '[^\p{L}[:space:]''-]', '', 'g'), '-'), '[[:space:]]+', ' ', 'g'
    ), ' ') AS customer_name,
    CASE WHEN NOT regexp_full_match(phone, '#ERROR!|-[0-9]+') THEN phone END AS phone
)
FROM (
    SELECT DISTINCT
        update_id, changed_at, received_at,
        upper(trim(customer_id, ' ')) AS customer_id,
        trim(COLUMNS(['customer_name', 'email', 'phone']), ' '),
        replace(trim(address, ' '), chr(10), ' ') AS address,
        trim(COLUMNS(['segment', 'country', 'city', 'state', 'postal_code', 'region']), ' ')
    FROM customer_updates
)
WHERE customer_id IS NOT NULL AND customer_name <> ''
