SELECT file_name, line_no,
       record['id'] AS id, record['store_id'] AS store_id, record['customer'] AS customer,
       TRY_CAST(record['subtotal'] AS BIGINT) AS subtotal,
       TRY_CAST(record['tax_paid'] AS BIGINT) AS tax_paid,
       TRY_CAST(record['order_total'] AS BIGINT) AS order_total,
       TRY_CAST(record['ordered_at'] AS TIMESTAMP) AS ordered_at
FROM csv_records
WHERE dataset = 'orders' AND is_accepted
