SELECT * FROM (
    SELECT 'raw_items' AS source,
           CASE WHEN order_id IS NULL THEN 'null_order'
                WHEN NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = i.order_id)
                    THEN 'unknown_order'
                WHEN product_id IS NULL THEN 'null_product'
                WHEN NOT EXISTS (SELECT 1 FROM raw_products WHERE sku = i.product_id)
                    THEN 'unknown_product' END AS reason,
           i.*
    FROM stg_order_items i
    UNION ALL
    SELECT 'raw_orders',
           CASE WHEN o.id IS NULL THEN 'null_id'
                WHEN NOT EXISTS (SELECT 1 FROM raw_items WHERE order_id = o.id) THEN 'no_items'
                WHEN NOT EXISTS (SELECT 1 FROM raw_items JOIN raw_products USING (sku)
                                 WHERE order_id = o.id) THEN 'no_known_product' END,
           NULL, o.id, NULL
    FROM raw_orders o
)
WHERE reason IS NOT NULL
