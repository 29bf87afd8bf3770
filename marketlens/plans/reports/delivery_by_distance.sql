-- Zip centroids are exact medians here; the Spark job's median sketch returns the same
-- value while a zip prefix has fewer than 10,000 distinct points, and a value within
-- 1/10,000 of the middle rank beyond that.
WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng,
           geolocation_city, geolocation_state
    FROM geo_points
),
centroids AS (
    SELECT zip, quantile_disc(lat, 0.5) AS lat, quantile_disc(lng, 0.5) AS lng
    FROM points WHERE lat IS NOT NULL AND lng IS NOT NULL
    GROUP BY zip
),
items AS (
    SELECT l.order_id, l.seller_id, o.customer_id,
           CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
                ELSE COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) END AS is_late,
           date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE) AS delivery_days
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
    WHERE o.order_status = 'delivered'
),
placed AS (
    SELECT i.*, sc.lat AS s_lat, sc.lng AS s_lng, cc.lat AS c_lat, cc.lng AS c_lng
    FROM items i
    LEFT JOIN shop_sellers s ON s.seller_id = i.seller_id
    LEFT JOIN centroids sc ON sc.zip = s.seller_zip_code_prefix
    LEFT JOIN shop_customers c ON c.customer_id = i.customer_id
    LEFT JOIN centroids cc ON cc.zip = c.customer_zip_code_prefix
),
measured AS (
    SELECT *, 2 * 6371.0 * asin(sqrt(pow(sin((radians(c_lat) - radians(s_lat)) / 2), 2)
              + cos(radians(s_lat)) * cos(radians(c_lat)) * pow(sin((radians(c_lng) - radians(s_lng)) / 2), 2))) AS km
    FROM placed
)
SELECT CASE WHEN km IS NULL THEN 'unknown' WHEN km < 50 THEN '0-50' WHEN km < 200 THEN '50-200'
            WHEN km < 500 THEN '200-500' WHEN km < 1000 THEN '500-1000' ELSE '1000+' END AS distance_band,
       COUNT(DISTINCT order_id)::BIGINT AS nb_orders,
       COUNT(*)::BIGINT AS nb_items,
       ROUND(SUM(delivery_days)::DOUBLE / NULLIF(COUNT(delivery_days), 0), 2) AS avg_delivery_days,
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE is_late) / COUNT(*), 2) AS late_pct
FROM measured
GROUP BY 1
