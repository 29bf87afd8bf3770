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
fct_orders AS (
    SELECT o.*,
           COALESCE(i.nb_items, 0)::BIGINT AS nb_items,
           COALESCE(i.total_items_price, 0)::DECIMAL(22,2) AS total_items_price,
           COALESCE(i.total_freight_value, 0)::DECIMAL(22,2) AS total_freight_value,
           COALESCE(p.nb_payments, 0)::BIGINT AS nb_payments,
           COALESCE(p.total_payment_value, 0)::DECIMAL(22,2) AS total_payment_value,
           r.avg_review_score,
           COALESCE(r.nb_reviews, 0)::BIGINT AS nb_reviews,
           date_diff('day', o.order_purchased_at::DATE, o.order_delivered_customer_at::DATE)::BIGINT AS delivery_days
    FROM stg_orders o
    LEFT JOIN (SELECT order_id, COUNT(*) AS nb_items, SUM(price) AS total_items_price,
                      SUM(freight_value) AS total_freight_value
               FROM order_lines GROUP BY order_id) i ON i.order_id = o.order_id
    LEFT JOIN (SELECT order_id, COUNT(*) AS nb_payments, SUM(payment_value) AS total_payment_value
               FROM order_payments GROUP BY order_id) p ON p.order_id = o.order_id
    LEFT JOIN (SELECT order_id, COUNT(*) AS nb_reviews, AVG(review_score::DOUBLE) AS avg_review_score
               FROM order_reviews GROUP BY order_id) r ON r.order_id = o.order_id
),
filtered AS (
    SELECT f.*
    FROM fct_orders f
    WHERE f.order_purchased_at >= TIMESTAMP '2017-01-01 00:00:00'
      AND f.order_purchased_at < TIMESTAMP '2018-09-01 00:00:00'
)
SELECT * FROM filtered
