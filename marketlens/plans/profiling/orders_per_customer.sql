SELECT nb_orders, COUNT(*)::BIGINT AS nb_customers
FROM (SELECT customer_unique_id, COUNT(*)::BIGINT AS nb_orders FROM shop_customers GROUP BY customer_unique_id)
GROUP BY nb_orders ORDER BY nb_orders
