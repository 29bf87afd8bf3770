SELECT DISTINCT product_category_name FROM catalog_products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
ORDER BY product_category_name
