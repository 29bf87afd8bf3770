-- A readable label for every category in the catalogue.
WITH names AS (
  SELECT product_category_name AS code FROM catalog_products GROUP BY 1
), shown AS (
  SELECT DISTINCT IFNULL(product_category_name_english, code) AS name
  FROM names LEFT JOIN category_translation ON product_category_name = code
)
SELECT name AS product_category_name,
       UPPER(LEFT(REPLACE(name, '_', ' '), 1)) || LOWER(REPLACE(name, '_', ' ')[2:]) AS label
FROM shown
