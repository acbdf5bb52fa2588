-- Every line with its fields by column name, and whether it is counted and accepted.
WITH split AS (
    SELECT *,
           if(regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*'),
              [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
              NULL) AS fields
    FROM csv_lines
), declared (dataset, names) AS (
    VALUES ('customers', ['id', 'name']),
           ('stores', ['id', 'name', 'opened_at', 'tax_rate']),
           ('products', ['sku', 'name', 'type', 'price', 'description']),
           ('supplies', ['id', 'name', 'cost', 'perishable', 'sku']),
           ('orders', ['id', 'store_id', 'customer', 'subtotal', 'tax_paid', 'order_total',
                       'ordered_at']),
           ('items', ['id', 'order_id', 'sku'])
), named AS (
    SELECT line.file_name, line.line_no, line.dataset,
           line.line_no <> 1 AND line.line_text <> '' AS is_counted,
           CASE WHEN list_sort(header.fields) = list_sort(names) AND len(line.fields) = len(names)
                THEN map(header.fields, [nullif(f, '') FOR f IN line.fields]) END AS record
    FROM split line
    LEFT JOIN split header ON header.file_name = line.file_name AND header.line_no = 1
    LEFT JOIN declared ON declared.dataset = line.dataset
)
SELECT *,
       is_counted AND record IS NOT NULL AND list_bool_and([
           CASE WHEN e.value IS NULL THEN true
                WHEN e.key IN ('subtotal', 'tax_paid', 'order_total', 'price', 'cost')
                    THEN regexp_full_match(e.value, '-?\d{1,15}')
                WHEN e.key = 'perishable' THEN lower(e.value) IN ('true', 'false')
                WHEN e.key = 'tax_rate' THEN regexp_full_match(e.value, '\d\d?(\.\d{1,4})?')
                WHEN e.key IN ('ordered_at', 'opened_at')
                    THEN e.value BETWEEN '0001' AND '9999-99' AND length(e.value) = 19
                         AND strftime(TRY_CAST(e.value AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
                             IS NOT DISTINCT FROM e.value
                ELSE true END
           FOR e IN map_entries(record)]) AS is_accepted
FROM named
