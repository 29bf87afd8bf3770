-- The fifteen best-selling named categories.
SELECT IFNULL(english.product_category_name_english, product.product_category_name) AS product_category_name,
       CAST(COALESCE(SUM(line.price), 0) AS DOUBLE) AS revenue
FROM catalog_products product
LEFT JOIN category_translation english USING (product_category_name)
LEFT JOIN order_lines line USING (product_id)
WHERE product.product_category_name IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 15
