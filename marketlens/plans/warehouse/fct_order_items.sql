WITH stg_orders AS (
    SELECT order_id, customer_id, order_status,
           order_purchase_timestamp AS order_purchased_at,
           order_approved_at AS order_approved_at,
           order_delivered_carrier_date AS order_delivered_carrier_at,
           order_delivered_customer_date AS order_delivered_customer_at,
           order_estimated_delivery_date AS order_estimated_delivery_at,
           COALESCE(order_delivered_customer_date < order_purchase_timestamp
                    OR order_approved_at < order_purchase_timestamp
                    OR order_delivered_customer_date < order_approved_at, FALSE) AS has_date_anomaly,
           CASE WHEN order_delivered_customer_date IS NULL THEN NULL
                ELSE COALESCE(order_delivered_customer_date > order_estimated_delivery_date, FALSE)
           END AS is_late_delivery
    FROM shop_orders
),
fct_order_items AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
           i.shipping_limit_date AS shipping_limit_at, o.customer_id, o.order_status,
           o.order_purchased_at, o.has_date_anomaly, o.is_late_delivery
    FROM order_lines i
    JOIN stg_orders o ON o.order_id = i.order_id
)
SELECT * FROM fct_order_items
