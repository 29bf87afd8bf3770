WITH delivered AS (
    SELECT o.order_id, o.customer_id,
           date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE) AS delivery_days,
           COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) AS is_late
    FROM shop_orders o
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT c.customer_state,
       COUNT(*)::BIGINT AS nb_delivered,
       ROUND(SUM(d.delivery_days)::DOUBLE / COUNT(*), 2) AS avg_delivery_days,
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE d.is_late) / COUNT(*), 2) AS late_pct
FROM delivered d
LEFT JOIN shop_customers c ON c.customer_id = d.customer_id
GROUP BY c.customer_state
ORDER BY avg_delivery_days DESC NULLS LAST, c.customer_state
