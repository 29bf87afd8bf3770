SELECT COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id))::BIGINT AS nb_unsold,
       ROUND(100.0::DOUBLE * COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id))
             / NULLIF(COUNT(*), 0), 2) AS catalog_pct
FROM catalog_products p
