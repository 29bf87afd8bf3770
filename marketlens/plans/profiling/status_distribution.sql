SELECT order_status, COUNT(*)::BIGINT AS nb_orders,
       ROUND(100.0::DOUBLE * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS pct
FROM shop_orders GROUP BY order_status ORDER BY nb_orders DESC, order_status
