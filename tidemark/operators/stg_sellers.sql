SELECT seller_id, seller_zip_code_prefix,
       lower(trim(seller_city, ' ')) AS seller_city, lower(trim(seller_state, ' ')) AS seller_state
FROM sellers
