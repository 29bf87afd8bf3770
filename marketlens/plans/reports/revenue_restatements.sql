-- Every purchase month's live revenue as it stood at each later month start.
WITH latest AS (
  SELECT GREATEST((SELECT MAX(order_purchase_timestamp) FROM shop_orders),
                  (SELECT MAX(updated_at) FROM order_updates)) AS newest
), point AS (
  SELECT UNNEST(GENERATE_SERIES(DATE_TRUNC('month', (SELECT MIN(order_purchase_timestamp) FROM shop_orders)),
                                DATE_TRUNC('month', newest) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of
  FROM latest
), paid AS (
  SELECT order_id, SUM(payment_value) AS value FROM order_payments GROUP BY 1
), standing AS (
  SELECT point.as_of, o.order_id, DATE_TRUNC('month', o.order_purchase_timestamp) AS month,
         COALESCE(ARG_MAX(u.order_status, (u.updated_at, u.update_id)), ANY_VALUE(o.order_status)) AS status
  FROM shop_orders o
  JOIN point ON point.as_of > DATE_TRUNC('month', o.order_purchase_timestamp)
  LEFT JOIN order_updates u ON u.order_id = o.order_id AND u.updated_at < point.as_of
  GROUP BY ALL
)
SELECT CAST(month AS DATE) AS month, CAST(as_of AS DATE) AS as_of,
       COUNT(*) FILTER (status NOT IN ('canceled', 'unavailable')) AS nb_orders,
       CAST(COALESCE(SUM(value) FILTER (status NOT IN ('canceled', 'unavailable')), 0) AS DOUBLE) AS revenue
FROM standing LEFT JOIN paid USING (order_id)
GROUP BY ALL
