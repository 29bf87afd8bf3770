-- Catalogue size and everything its products brought in.
SELECT (SELECT CAST(COALESCE(SUM(price), 0) AS DOUBLE) FROM order_lines
        WHERE product_id IN (SELECT product_id FROM catalog_products)) AS revenue,
       (SELECT COUNT(*) FROM catalog_products) AS nb_products
