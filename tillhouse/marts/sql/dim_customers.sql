SELECT md5(ifnull(customer_id, '_null_')) AS customer_sk, * FROM stg_customers
