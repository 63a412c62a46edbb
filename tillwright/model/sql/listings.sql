-- Raw product listings, trimmed.
SELECT trim(COLUMNS(*), ' ') FROM raw_products
