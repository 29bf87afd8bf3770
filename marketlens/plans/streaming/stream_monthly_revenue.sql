SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month,
       COUNT(DISTINCT o.order_id)::BIGINT AS nb_orders,
       COALESCE(SUM(p.payment_value), 0)::DOUBLE AS revenue
FROM shop_orders o
LEFT JOIN order_payments p ON p.order_id = o.order_id
WHERE o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1 ORDER BY 1
