-- Raw customers, trimmed, with upper-case ids and one-line addresses.
SELECT
    upper(trim(customer_id, ' ')) AS customer_id,
    trim(COLUMNS(['customer_name', 'email', 'phone']), ' '),
    replace(trim(address, ' '), chr(10), ' ') AS address,
    trim(COLUMNS(['segment', 'country', 'city', 'state', 'postal_code', 'region']), ' ')
FROM raw_customers
