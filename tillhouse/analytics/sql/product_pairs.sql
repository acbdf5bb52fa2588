WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM fct_order_items)
)
SELECT *, baskets_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / baskets_a / baskets_b
              AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
WHERE baskets_both >= 3
