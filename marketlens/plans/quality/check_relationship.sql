SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_at, price, freight_value
FROM order_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
