-- What part of all item revenue the three best named categories take.
WITH sales AS (
  SELECT product_category_name AS code, SUM(price) AS value
  FROM order_lines JOIN catalog_products USING (product_id)
  GROUP BY 1
), named AS (
  SELECT IFNULL(product_category_name_english, code) AS name, SUM(value) AS value
  FROM sales LEFT JOIN category_translation ON product_category_name = code
  WHERE code IS NOT NULL
  GROUP BY 1
  ORDER BY value DESC, name
  LIMIT 3
)
SELECT ROUND(100 * CAST(SUM(value) AS DOUBLE) / NULLIF(CAST((SELECT SUM(value) FROM sales) AS DOUBLE), 0), 6) AS share_pct
FROM named
