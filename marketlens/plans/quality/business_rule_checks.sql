SELECT rule, table_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM (
    SELECT 'delivery_after_purchase' AS rule, 'shop_orders' AS table_name,
           COUNT(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp)::BIGINT AS failures
    FROM shop_orders
    UNION ALL
    SELECT 'non_negative_item_amounts', 'order_lines',
           COUNT(*) FILTER (WHERE price < 0 OR freight_value < 0)::BIGINT FROM order_lines
    UNION ALL
    SELECT 'non_negative_payments', 'order_payments',
           COUNT(*) FILTER (WHERE payment_value < 0)::BIGINT FROM order_payments
)
