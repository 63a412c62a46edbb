-- Customer rows without a name.
-- uses: prepared_customers
SELECT * FROM prepared_customers WHERE coalesce(customer_name, '') = ''
