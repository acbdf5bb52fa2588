WITH observed AS (
    SELECT id, sku, loaded_at, max(cost) AS cost FROM raw_supplies GROUP BY ALL
), changed AS (
    SELECT * FROM observed
    WINDOW w AS (PARTITION BY id, sku ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1 OR cost IS DISTINCT FROM lag(cost) OVER w
)
SELECT id AS supply_id, sku AS product_id, (cost * 0.01)::DECIMAL(16, 2) AS supply_cost,
       loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY id, sku ORDER BY loaded_at) AS valid_to,
       valid_to IS NULL AS is_current
FROM changed
