SELECT * FROM raw_customers AS staged (customer_id, customer_name)
