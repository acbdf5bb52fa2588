-- Each sku's stored and delivered row side by side, with the columns in which they differ.
WITH delivered AS (
    SELECT DISTINCT ON (sku) sku, name, type, price, description
    FROM load_products_csv
    WHERE sku IS NOT NULL
    ORDER BY file_name DESC, line_no DESC
)
SELECT ifnull(o.sku, n.sku) AS sku, o AS stored, n AS sent,
       o.sku IS NOT NULL AS is_stored, n.sku IS NOT NULL AS is_sent,
       concat_ws(',', if(o.name IS DISTINCT FROM n.name, 'name', NULL),
                      if(o.type IS DISTINCT FROM n.type, 'type', NULL),
                      if(o.price IS DISTINCT FROM n.price, 'price', NULL),
                      if(o.description IS DISTINCT FROM n.description, 'description', NULL))
           AS differing
FROM raw_products o FULL JOIN delivered n ON o.sku = n.sku
