-- Each cell of a named customer row that cleaning changes.
WITH named AS (
    SELECT upper(trim(customer_id, ' ')) AS clean_id, * FROM raw_customers WHERE trim(customer_name, ' ') <> ''
), cells AS (
    SELECT *, trim(raw_value, ' ') AS trimmed
    FROM (UNPIVOT named ON COLUMNS(* EXCLUDE clean_id) INTO NAME column_name VALUE raw_value)
)
SELECT clean_id AS customer_id, column_name, raw_value, CASE column_name
    WHEN 'customer_id' THEN upper(trimmed)
    WHEN 'address' THEN replace(trimmed, chr(10), ' ')
    WHEN 'phone' THEN CASE WHEN NOT regexp_full_match(trimmed, '#ERROR!|-[0-9]+') THEN trimmed END
    WHEN 'customer_name' THEN trim(regexp_replace(
        trim(regexp_replace(trimmed, '[^\p{L}[:space:]''-]', '', 'g'), '-'), '[[:space:]]+', ' ', 'g'
    ), ' ')
    ELSE trimmed
END AS clean_value
FROM cells
WHERE clean_value IS DISTINCT FROM raw_value
