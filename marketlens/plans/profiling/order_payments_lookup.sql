SELECT order_id, payment_type, payment_installments, payment_value FROM order_payments
WHERE order_id = (SELECT order_id FROM order_payments GROUP BY order_id ORDER BY COUNT(*) DESC, order_id LIMIT 1)
