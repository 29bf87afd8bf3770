SELECT order_id, COUNT(*)::BIGINT AS nb_payments, SUM(payment_value)::DECIMAL(22,2) AS total_paid
FROM order_payments GROUP BY order_id ORDER BY nb_payments DESC, order_id LIMIT 5
