WITH t AS (
    SELECT product_category_name, lower(trim(product_category_name_english, ' ')) AS english FROM category_translation
)
SELECT p.product_id, coalesce(t.english, p.product_category_name, 'unknown') AS category_name,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN t ON p.product_category_name = t.english
