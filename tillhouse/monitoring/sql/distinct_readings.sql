SELECT DISTINCT ON (reading_id) * FROM usage_metering
