SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower(trim(customer_city, ' ')) AS customer_city, lower(trim(customer_state, ' ')) AS customer_state
FROM customers
