, held AS (SELECT DISTINCT order_id, product_id FROM items WHERE product_id IS NOT NULL)
, each AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
, pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN each a ON product_a = a.product_id JOIN each b ON product_b = b.product_id
