-- The ten best-selling categories; products without one form a group of their own.
SELECT IFNULL(english.product_category_name_english, product.product_category_name) AS product_category_name,
       COUNT(DISTINCT product.product_id) AS nb_products,
       COUNT(line.order_id) AS nb_sales,
       CAST(COALESCE(SUM(line.price), 0) AS DOUBLE) AS revenue
FROM catalog_products product
LEFT JOIN category_translation english USING (product_category_name)
LEFT JOIN order_lines line USING (product_id)
GROUP BY 1
ORDER BY revenue DESC, 1 NULLS LAST
LIMIT 10
