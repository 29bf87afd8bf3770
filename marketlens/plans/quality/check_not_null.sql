WITH stg_products AS (
    SELECT p.product_id,
           COALESCE(t.product_category_name_english, p.product_category_name) AS product_category_name,
           p.product_name_lenght AS product_name_length,
           p.product_description_lenght AS product_description_length,
           p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm,
           p.product_width_cm
    FROM catalog_products p
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
)
SELECT * FROM stg_products WHERE product_category_name IS NULL
