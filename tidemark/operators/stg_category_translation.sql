SELECT product_category_name, lower(trim(product_category_name_english, ' ')) AS product_category_name_english
FROM category_translation
