SELECT file_name, line_no, record['sku'] AS sku, record['name'] AS name, record['type'] AS type,
       TRY_CAST(record['price'] AS BIGINT) AS price, record['description'] AS description
FROM csv_records
WHERE dataset = 'products' AND is_accepted
