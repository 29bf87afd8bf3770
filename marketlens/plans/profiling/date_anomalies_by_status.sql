SELECT order_status, COUNT(*)::BIGINT AS nb_orders FROM shop_orders
WHERE COALESCE(order_delivered_customer_date < order_purchase_timestamp
                OR order_approved_at < order_purchase_timestamp
                OR order_delivered_customer_date < order_approved_at, FALSE)
GROUP BY order_status ORDER BY nb_orders DESC, order_status
