SELECT COUNT(*)::BIGINT AS nb_products FROM catalog_products
WHERE product_category_name IS NULL AND product_description_lenght IS NULL AND product_weight_g IS NULL
