SELECT location_id, location_name, tax_rate, opened_at::DATE AS opened_date
FROM raw_stores AS staged (location_id, location_name)
