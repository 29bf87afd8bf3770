-- Pairs of products that share an order, against what chance would give.
WITH held AS (
  SELECT DISTINCT order_id, product_id FROM order_lines
), sold AS (
  SELECT product_id, COUNT(*) AS n FROM held GROUP BY 1
), pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, pair.n AS nb_orders, a.n AS nb_orders_a, b.n AS nb_orders_b,
       CAST(pair.n AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held) / (a.n * b.n) AS lift
FROM pair
JOIN sold a ON a.product_id = product_a
JOIN sold b ON b.product_id = product_b
