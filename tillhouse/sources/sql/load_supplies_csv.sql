SELECT file_name, line_no, record['id'] AS id, record['name'] AS name,
       TRY_CAST(record['cost'] AS BIGINT) AS cost,
       lower(record['perishable']) = 'true' AS perishable, record['sku'] AS sku
FROM csv_records
WHERE dataset = 'supplies' AND is_accepted
