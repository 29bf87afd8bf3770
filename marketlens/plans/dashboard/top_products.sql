-- The ten products with the most item revenue.
WITH best AS (
  SELECT product_id, COUNT(line.order_id) AS units, COALESCE(SUM(price), 0) AS value
  FROM catalog_products LEFT JOIN order_lines line USING (product_id)
  GROUP BY 1
  ORDER BY value DESC, product_id
  LIMIT 10
)
SELECT product_id, IFNULL(product_category_name_english, product_category_name) AS product_category_name,
       units AS nb_times_sold, CAST(value AS DOUBLE) AS total_revenue
FROM best
JOIN catalog_products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
ORDER BY value DESC, product_id
