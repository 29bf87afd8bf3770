SELECT nb_items, COUNT(*)::BIGINT AS nb_orders
FROM (SELECT order_id, COUNT(*)::BIGINT AS nb_items FROM order_lines GROUP BY order_id)
GROUP BY nb_items ORDER BY nb_items
