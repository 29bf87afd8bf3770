SELECT order_id, order_item_id, COUNT(*)::BIGINT AS n_records FROM order_lines
GROUP BY order_id, order_item_id HAVING COUNT(*) > 1
