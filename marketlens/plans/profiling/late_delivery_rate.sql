SELECT COUNT(*)::BIGINT AS nb_delivered,
       COUNT(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::BIGINT AS nb_late,
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
             / NULLIF(COUNT(*), 0), 2) AS late_pct
FROM shop_orders WHERE order_status = 'delivered'
