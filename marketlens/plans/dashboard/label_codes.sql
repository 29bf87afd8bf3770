SELECT s.order_status, COALESCE(l.label, s.order_status) AS status_label
FROM (SELECT DISTINCT order_status FROM shop_orders) s
LEFT JOIN (VALUES ('created', 'Order placed'), ('approved', 'Payment accepted'), ('invoiced', 'Invoice issued'),
                  ('processing', 'Being packed'), ('shipped', 'On its way'), ('delivered', 'Arrived'),
                  ('canceled', 'Called off'), ('unavailable', 'Out of stock')) l(code, label) ON l.code = s.order_status
