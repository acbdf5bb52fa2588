SELECT sku,
       CASE WHEN NOT is_stored THEN 'added' WHEN NOT is_sent THEN 'removed' ELSE 'changed' END
           AS change,
       if(is_stored AND is_sent, differing, NULL) AS changed_columns,
       stored.price AS old_price, sent.price AS new_price
FROM product_versions
WHERE NOT is_stored OR NOT is_sent OR differing <> ''
