SELECT * EXCLUDE (cents),
       (cents * 0.01)::DECIMAL(16, 2) AS product_price,
       product_type IS NOT DISTINCT FROM 'sandwich' AS is_food_item,
       product_type IS NOT DISTINCT FROM 'beverage' AS is_drink_item
FROM raw_products AS staged (product_id, product_name, product_type, cents, product_description)
