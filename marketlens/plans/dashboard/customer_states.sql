WITH dim_customers AS (
    SELECT c.customer_unique_id,
           COUNT(DISTINCT o.order_id)::BIGINT AS nb_orders,
           MIN(o.order_purchase_timestamp) AS first_order_at,
           MAX(o.order_purchase_timestamp) AS last_order_at,
           arg_max(c.customer_city, (o.order_purchase_timestamp, o.order_id))
               FILTER (WHERE c.customer_city IS NOT NULL) AS customer_city,
           arg_max(c.customer_state, (o.order_purchase_timestamp, o.order_id))
               FILTER (WHERE c.customer_state IS NOT NULL) AS customer_state,
           CASE WHEN COUNT(DISTINCT o.order_id) = 1 THEN 'one_time' ELSE 'returning' END AS customer_type
    FROM shop_customers c
    JOIN shop_orders o ON o.customer_id = c.customer_id
    GROUP BY c.customer_unique_id
)
SELECT DISTINCT customer_state FROM dim_customers
WHERE customer_state IS NOT NULL ORDER BY customer_state
