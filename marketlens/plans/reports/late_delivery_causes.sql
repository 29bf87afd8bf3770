-- Whether a seller's late orders were handed over late or carried late.
WITH handed AS (
  SELECT order_id, seller_id, MAX(shipping_limit_date) AS due FROM order_lines GROUP BY ALL
), judged AS (
  SELECT seller_id, COALESCE(order_delivered_customer_date > order_estimated_delivery_date, FALSE) AS late,
         EPOCH_US(order_delivered_customer_date) - EPOCH_US(order_estimated_delivery_date) AS delay,
         EPOCH_US(order_delivered_carrier_date) - EPOCH_US(due) AS handover
  FROM handed JOIN shop_orders USING (order_id)
  WHERE order_status = 'delivered'
)
SELECT seller_id, COUNT(*) AS nb_orders, COUNT(*) FILTER (late) AS nb_late,
       COUNT(*) FILTER (late AND handover >= delay) AS nb_late_by_seller,
       COUNT(*) FILTER (late AND handover < delay) AS nb_late_by_carrier,
       COUNT(*) FILTER (late AND handover IS NULL) AS nb_late_unexplained
FROM judged
GROUP BY 1
