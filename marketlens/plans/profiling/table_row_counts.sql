SELECT 'shop_orders' AS table_name, COUNT(*)::BIGINT AS nb_rows FROM shop_orders
UNION ALL SELECT 'shop_customers', COUNT(*)::BIGINT FROM shop_customers
UNION ALL SELECT 'order_lines', COUNT(*)::BIGINT FROM order_lines
UNION ALL SELECT 'order_payments', COUNT(*)::BIGINT FROM order_payments
UNION ALL SELECT 'order_reviews', COUNT(*)::BIGINT FROM order_reviews
UNION ALL SELECT 'catalog_products', COUNT(*)::BIGINT FROM catalog_products
UNION ALL SELECT 'shop_sellers', COUNT(*)::BIGINT FROM shop_sellers
