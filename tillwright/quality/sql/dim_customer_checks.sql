-- The customer rules before and after cleaning.
-- uses: dim_customer
WITH staged AS (
    SELECT 'raw' AS found_in, * FROM raw_customers
    UNION ALL SELECT 'dimension', * FROM dim_customer
), counts AS (
    SELECT
        stage,
        count(found_in) AS has_rows,
        count(found_in) - count(DISTINCT [customer_id]) FILTER (found_in IS NOT NULL) AS duplicate_id,
        count(found_in) FILTER (coalesce(customer_name, '') = '') AS blank_name,
        count(*) FILTER (regexp_matches(customer_name, '[0-9]')) AS name_digit,
        count(*) FILTER (regexp_matches(customer_name, '[^\p{L}[:space:]''-]')) AS name_symbol,
        count(*) FILTER (customer_name LIKE '-%' OR customer_name LIKE '%-') AS name_edge_hyphen,
        count(*) FILTER (regexp_matches(customer_name, '[[:space:]][[:space:]]')) AS name_space_run,
        count(*) FILTER (customer_name LIKE ' %' OR customer_name LIKE '% ') AS name_untrimmed,
        count(*) FILTER (customer_id <> upper(customer_id)) AS id_not_upper,
        count(*) FILTER (phone = '#ERROR!') AS phone_error,
        count(*) FILTER (regexp_full_match(phone, '-[0-9]+')) AS phone_negative
    FROM (VALUES ('raw'), ('dimension')) AS stages (stage)
    LEFT JOIN staged ON found_in = stage
    GROUP BY stage
)
SELECT *, (observed > 0) = starts_with(rule, 'has_') AS passed, stage = 'dimension' AS blocking
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE stage) INTO NAME rule VALUE observed)
