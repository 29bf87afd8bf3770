SELECT COUNT(*)::BIGINT AS nb_rows,
       (COUNT(*) - COUNT(product_category_name))::BIGINT AS nulls_category,
       (COUNT(*) - COUNT(product_weight_g))::BIGINT AS nulls_weight,
       (COUNT(*) - COUNT(product_length_cm))::BIGINT AS nulls_length,
       (COUNT(*) - COUNT(product_description_lenght))::BIGINT AS nulls_description
FROM catalog_products
