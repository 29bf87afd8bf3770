WITH stg_products AS (
    SELECT p.product_id,
           COALESCE(t.product_category_name_english, p.product_category_name) AS product_category_name,
           p.product_name_lenght AS product_name_length,
           p.product_description_lenght AS product_description_length,
           p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm,
           p.product_width_cm
    FROM catalog_products p
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
dim_products AS (
    SELECT p.product_id, p.product_category_name, p.product_weight_g, p.product_length_cm,
           p.product_height_cm, p.product_width_cm, p.product_photos_qty,
           COALESCE(s.n, 0)::BIGINT AS nb_times_sold,
           COALESCE(s.rev, 0)::DECIMAL(22,2) AS total_revenue,
           s.rev::DOUBLE / NULLIF(s.n_price, 0) AS avg_selling_price
    FROM stg_products p
    LEFT JOIN (SELECT product_id, COUNT(*) AS n, SUM(price) AS rev, COUNT(price) AS n_price
               FROM order_lines GROUP BY product_id) s ON s.product_id = p.product_id
)
SELECT * FROM dim_products
