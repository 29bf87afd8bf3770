SELECT COUNT(DISTINCT p.product_category_name)::BIGINT AS nb_categories,
       COUNT(DISTINCT p.product_category_name) FILTER (WHERE t.product_category_name IS NOT NULL)::BIGINT AS nb_translated,
       COUNT(*) FILTER (WHERE t.product_category_name IS NULL)::BIGINT AS nb_untranslated_products
FROM catalog_products p
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
