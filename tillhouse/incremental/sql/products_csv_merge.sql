SELECT sku, kept.name, kept.type, kept.price, kept.description,
       CASE WHEN NOT is_stored THEN 'inserted'
            WHEN is_sent AND differing <> '' THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT *, if(is_sent, sent, stored) AS kept FROM product_versions)
