-- Orders whose payments differ from their items and freight.
WITH owed AS (
  SELECT order_id, SUM(price + COALESCE(freight_value, 0)) AS owed FROM order_lines GROUP BY 1
), paid AS (
  SELECT order_id, SUM(payment_value) AS paid FROM order_payments GROUP BY 1
), both_sides AS (
  SELECT order_id, order_status, owed IS NULL AS no_items, paid IS NULL AS unpaid,
         CAST(COALESCE(owed, 0) AS DECIMAL(22, 2)) AS owed, CAST(COALESCE(paid, 0) AS DECIMAL(22, 2)) AS paid
  FROM owed FULL JOIN paid USING (order_id) FULL JOIN shop_orders USING (order_id)
)
SELECT order_id, order_status, owed, paid, CAST(paid - owed AS DECIMAL(22, 2)) AS difference,
       CASE WHEN no_items THEN 'no_items' WHEN unpaid THEN 'unpaid' WHEN paid > owed THEN 'overpaid' ELSE 'underpaid' END AS reason
FROM both_sides
WHERE paid <> owed
