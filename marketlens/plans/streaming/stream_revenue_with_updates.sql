-- Live and lost revenue per purchase month, each order having its newest status.
WITH newest AS (
  SELECT order_id, ARG_MAX(order_status, (updated_at, update_id)) AS order_status
  FROM order_updates
  GROUP BY order_id
), paid AS (
  SELECT order_id, SUM(payment_value) AS value FROM order_payments GROUP BY order_id
), standing AS (
  SELECT o.order_purchase_timestamp AS bought, COALESCE(p.value, 0) AS value,
         COALESCE(n.order_status, o.order_status) NOT IN ('canceled', 'unavailable') AS live
  FROM shop_orders o
  LEFT JOIN newest n USING (order_id)
  LEFT JOIN paid p USING (order_id)
)
SELECT CAST(DATE_TRUNC('month', bought) AS DATE) AS month,
       COUNT(*) FILTER (live) AS nb_orders,
       CAST(COALESCE(SUM(value) FILTER (live), 0) AS DOUBLE) AS revenue,
       COUNT(*) FILTER (NOT live) AS nb_lost_orders,
       CAST(COALESCE(SUM(value) FILTER (NOT live), 0) AS DOUBLE) AS lost_revenue
FROM standing
GROUP BY 1
ORDER BY 1
