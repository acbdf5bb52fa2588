SELECT * EXCLUDE (loaded_at) FROM raw_items AS staged (order_item_id, order_id, product_id)
