-- Item revenue and units per named category and purchase month.
SELECT IFNULL(english.product_category_name_english, product.product_category_name) AS product_category_name,
       CAST(DATE_TRUNC('month', bought.order_purchase_timestamp) AS DATE) AS month,
       CAST(SUM(line.price) AS DOUBLE) AS revenue, COUNT(*) AS nb_sales
FROM order_lines line
JOIN shop_orders bought USING (order_id)
JOIN catalog_products product USING (product_id)
LEFT JOIN category_translation english USING (product_category_name)
WHERE product.product_category_name IS NOT NULL
GROUP BY ALL
