SELECT table_name, latest_at,
       date_diff('microsecond', latest_at, TIMESTAMP '2018-10-01 00:00:00') / 3600000000.0 AS age_hours,
       CASE WHEN latest_at IS NULL OR date_diff('microsecond', latest_at, TIMESTAMP '2018-10-01 00:00:00') / 3600000000.0 > 72 THEN 'error'
            WHEN date_diff('microsecond', latest_at, TIMESTAMP '2018-10-01 00:00:00') / 3600000000.0 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT 'shop_orders' AS table_name, MAX(order_purchase_timestamp) AS latest_at FROM shop_orders
      UNION ALL
      SELECT 'order_reviews', MAX(review_creation_date) FROM order_reviews)
