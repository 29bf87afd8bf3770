-- Each order's periods of unbroken status.
WITH report AS (
  SELECT order_id, order_status, NULL AS updated_at, NULL AS update_id FROM shop_orders
  UNION ALL
  SELECT DISTINCT order_id, order_status, updated_at, update_id FROM order_updates SEMI JOIN shop_orders USING (order_id)
), turn AS (
  SELECT *, LAG(order_status) OVER (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id) AS held FROM report
)
SELECT order_id, ROW_NUMBER() OVER period AS period_no, order_status, updated_at AS valid_from,
       LEAD(updated_at) OVER period AS valid_to, LEAD(updated_at) OVER period IS NULL AS is_current
FROM turn
WHERE updated_at IS NULL OR order_status IS DISTINCT FROM held
WINDOW period AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
