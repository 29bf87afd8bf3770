SELECT customer_unique_id, COUNT(*)::BIGINT AS nb_orders FROM shop_customers
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id ORDER BY nb_orders DESC, customer_unique_id LIMIT 1
