SELECT nb_payments, COUNT(*)::BIGINT AS nb_orders
FROM (SELECT order_id, COUNT(*)::BIGINT AS nb_payments FROM order_payments GROUP BY order_id)
GROUP BY nb_payments ORDER BY nb_payments
