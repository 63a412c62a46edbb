-- Of each id's cleaned rows, the one that sorts first.
-- uses: cleaned_customers
SELECT *
FROM cleaned_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_name, email, phone, address, segment, country, city, state, postal_code, region
) = 1
