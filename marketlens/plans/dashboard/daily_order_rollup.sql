WITH orders AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
                ELSE COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) END AS is_late,
           COALESCE(p.paid, 0) AS paid
    FROM shop_orders o
    LEFT JOIN (SELECT order_id, SUM(payment_value) AS paid FROM order_payments GROUP BY order_id) p
           ON p.order_id = o.order_id
)
SELECT o.order_purchase_timestamp::DATE AS purchase_date,
       c.customer_state,
       o.order_status,
       COUNT(*)::BIGINT AS nb_orders,
       SUM(o.paid)::DECIMAL(22,2) AS revenue,
       COUNT(*) FILTER (WHERE o.is_late)::BIGINT AS nb_late,
       COUNT(*) FILTER (WHERE o.order_status = 'delivered')::BIGINT AS nb_delivered
FROM orders o
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2, 3
