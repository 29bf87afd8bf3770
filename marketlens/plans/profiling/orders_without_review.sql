SELECT COUNT(*)::BIGINT AS nb_orders FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id)
