SELECT 'stg_orders' AS table_name, 'staging' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
)
SELECT * FROM stg_orders
)
UNION ALL
SELECT 'stg_order_items' AS table_name, 'staging' AS layer, count(*) AS row_count FROM (
WITH stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
)
SELECT * FROM stg_items
)
UNION ALL
SELECT 'stg_order_payments' AS table_name, 'staging' AS layer, count(*) AS row_count FROM (
SELECT order_id, payment_sequential, lower(payment_type) AS payment_type, payment_installments, payment_value
FROM order_payments
)
UNION ALL
SELECT 'stg_order_reviews' AS table_name, 'staging' AS layer, count(*) AS row_count FROM (
SELECT review_id, order_id, review_score,
       trim(review_comment_title, ' ') AS review_title,
       trim(review_comment_message, ' ') AS review_message,
       CAST(review_creation_date AS TIMESTAMP) AS review_created_at,
       CAST(review_answer_timestamp AS TIMESTAMP) AS review_answered_at
FROM order_reviews
)
UNION ALL
SELECT 'stg_customers' AS table_name, 'staging' AS layer, count(*) AS row_count FROM (
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower(trim(customer_city, ' ')) AS customer_city, lower(trim(customer_state, ' ')) AS customer_state
FROM customers
)
UNION ALL
SELECT 'stg_sellers' AS table_name, 'staging' AS layer, count(*) AS row_count FROM (
SELECT seller_id, seller_zip_code_prefix,
       lower(trim(seller_city, ' ')) AS seller_city, lower(trim(seller_state, ' ')) AS seller_state
FROM sellers
)
UNION ALL
SELECT 'stg_products' AS table_name, 'staging' AS layer, count(*) AS row_count FROM (
SELECT product_id, product_category_name,
       product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM products
)
UNION ALL
SELECT 'stg_category_translation' AS table_name, 'staging' AS layer, count(*) AS row_count FROM (
SELECT product_category_name, lower(trim(product_category_name_english, ' ')) AS product_category_name_english
FROM category_translation
)
UNION ALL
SELECT 'stg_geolocation' AS table_name, 'staging' AS layer, count(*) AS row_count FROM (
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       lower(trim(geolocation_city, ' ')) AS geolocation_city, lower(trim(geolocation_state, ' ')) AS geolocation_state
FROM geolocation
)
UNION ALL
SELECT 'dim_customers' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
SELECT DISTINCT * FROM (
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower(trim(customer_city, ' ')) AS customer_city, lower(trim(customer_state, ' ')) AS customer_state
FROM customers
)
)
UNION ALL
SELECT 'dim_sellers' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
SELECT DISTINCT * FROM (
SELECT seller_id, seller_zip_code_prefix,
       lower(trim(seller_city, ' ')) AS seller_city, lower(trim(seller_state, ' ')) AS seller_state
FROM sellers
)
)
UNION ALL
SELECT 'dim_products' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH t AS (
    SELECT product_category_name, lower(trim(product_category_name_english, ' ')) AS english FROM category_translation
)
SELECT p.product_id, coalesce(t.english, p.product_category_name, 'unknown') AS category_name,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN t ON p.product_category_name = t.english
)
UNION ALL
SELECT 'fact_payments' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
)
SELECT p.order_id, o.customer_id, p.payment_sequential, lower(p.payment_type) AS payment_type,
       p.payment_installments, p.payment_value, o.order_purchase_at
FROM order_payments p JOIN stg_orders o ON p.order_id = o.order_id
)
UNION ALL
SELECT 'fact_reviews' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
)
SELECT r.review_id, r.order_id, o.customer_id, r.review_score,
       CAST(r.review_creation_date AS TIMESTAMP) AS review_created_at,
       CAST(r.review_answer_timestamp AS TIMESTAMP) AS review_answered_at
FROM order_reviews r JOIN stg_orders o ON r.order_id = o.order_id
)
UNION ALL
SELECT 'fact_sales' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
),
stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
),
fact AS (
    SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id, o.order_purchase_at,
           o.delivered_customer_at, o.updated_at, i.price, i.freight_value, i.total_item_value
    FROM stg_items i JOIN stg_orders o ON i.order_id = o.order_id
)
SELECT * FROM fact
)
UNION ALL
SELECT 'revenue_summary' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
),
valid_orders AS (
    SELECT * FROM stg_orders WHERE order_status NOT IN ('canceled', 'cancelled')
),
stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
)
SELECT count(DISTINCT v.order_id) AS total_orders,
       CAST(sum(i.total_item_value) AS DECIMAL(38,2)) AS total_revenue,
       avg(CAST(i.total_item_value AS DOUBLE)) AS average_order_value,
       count(DISTINCT v.customer_id) AS active_customers
FROM valid_orders v
LEFT JOIN stg_items i ON v.order_id = i.order_id
LEFT JOIN order_payments p ON v.order_id = p.order_id
)
UNION ALL
SELECT 'revenue_by_category' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
)
, by_slug AS (
    SELECT p.product_category_name AS slug, sum(i.total_item_value) AS revenue, count(DISTINCT i.order_id) AS order_count
    FROM stg_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1
),
t AS (SELECT product_category_name, lower(trim(product_category_name_english, ' ')) AS english FROM category_translation)
SELECT t.english AS category_name, CAST(g.revenue AS DECIMAL(38,2)) AS revenue, g.order_count,
       CAST(g.revenue AS DOUBLE) / g.order_count AS avg_order_value
FROM by_slug g LEFT JOIN t ON g.slug = t.product_category_name
)
UNION ALL
SELECT 'revenue_by_state' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
),
valid_orders AS (
    SELECT * FROM stg_orders WHERE order_status NOT IN ('canceled', 'cancelled')
),
stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
)
SELECT c.customer_state,
       CAST(sum(i.total_item_value) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT v.order_id) AS order_count,
       CAST(sum(i.total_item_value) AS DOUBLE) / count(DISTINCT v.order_id) AS avg_order_value
FROM valid_orders v
LEFT JOIN (SELECT customer_id, lower(trim(customer_state, ' ')) AS customer_state FROM customers) c
       ON v.customer_id = c.customer_id
LEFT JOIN stg_items i ON v.order_id = i.order_id
GROUP BY c.customer_state
)
UNION ALL
SELECT 'revenue_by_seller' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
),
valid_orders AS (
    SELECT * FROM stg_orders WHERE order_status NOT IN ('canceled', 'cancelled')
),
stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
)
, per_seller AS (
    SELECT i.seller_id, sum(i.total_item_value) AS revenue, count(DISTINCT i.order_id) AS order_count
    FROM stg_items i JOIN valid_orders v ON i.order_id = v.order_id GROUP BY 1
)
SELECT g.seller_id, s.seller_city, s.seller_state, CAST(g.revenue AS DECIMAL(38,2)) AS revenue, g.order_count,
       CAST(g.revenue AS DOUBLE) / g.order_count AS avg_order_value
FROM per_seller g
LEFT JOIN (SELECT seller_id, lower(trim(seller_city, ' ')) AS seller_city, lower(trim(seller_state, ' ')) AS seller_state
           FROM sellers) s ON g.seller_id = s.seller_id
)
UNION ALL
SELECT 'product_review_metrics' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
SELECT i.product_id,
       count(r.review_id) AS review_count,
       avg(CAST(r.review_score AS DOUBLE)) AS avg_review_score,
       count(*) FILTER (WHERE r.review_score <= 2) AS negative_review_count,
       CASE WHEN count(r.review_id) = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE r.review_score <= 2) AS DOUBLE) / count(r.review_id) END AS negative_review_ratio
FROM order_reviews r JOIN order_items i ON r.order_id = i.order_id
GROUP BY i.product_id
)
UNION ALL
SELECT 'customer_ltv' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
),
valid_orders AS (
    SELECT * FROM stg_orders WHERE order_status NOT IN ('canceled', 'cancelled')
),
stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
),
ltv_joined AS (
    SELECT v.order_id, v.customer_id, v.order_purchase_at, v.updated_at,
           i.total_item_value AS item_value, p.payment_value AS pay_value
    FROM valid_orders v
    LEFT JOIN stg_items i ON v.order_id = i.order_id
    LEFT JOIN order_payments p ON v.order_id = p.order_id
),
ltv_orders AS (
    SELECT order_id, customer_id, min(order_purchase_at) AS order_purchase_at, max(updated_at) AS updated_at,
           sum(item_value) AS order_value, sum(pay_value) AS payment_value
    FROM ltv_joined GROUP BY order_id, customer_id
),
customer_ltv AS (
    SELECT customer_id,
           min(order_purchase_at) AS first_order_at,
           max(order_purchase_at) AS last_order_at,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(order_value) AS DECIMAL(38,2)) AS total_revenue,
           CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_payment_value,
           avg(CAST(order_value AS DOUBLE)) AS avg_order_value,
           date_diff('day', CAST(min(order_purchase_at) AS DATE), CAST(max(order_purchase_at) AS DATE)) AS customer_age_days,
           count(DISTINCT order_id) > 1 AS is_repeat_customer,
           CASE WHEN sum(order_value) > 0 THEN CAST(sum(order_value) AS DOUBLE) / count(DISTINCT order_id) ELSE 0.0 END
               AS avg_revenue_per_order,
           max(updated_at) AS last_activity_at
    FROM ltv_orders GROUP BY customer_id
)
SELECT * FROM customer_ltv
)
UNION ALL
SELECT 'churn_prediction_dataset' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
),
valid_orders AS (
    SELECT * FROM stg_orders WHERE order_status NOT IN ('canceled', 'cancelled')
),
churn_ranked AS (
    SELECT customer_id, order_purchase_at,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_purchase_at DESC) AS rn
    FROM valid_orders
),
churn_pairs AS (
    SELECT customer_id,
           max(CASE WHEN rn = 1 THEN order_purchase_at END) AS last_order_at,
           max(CASE WHEN rn = 2 THEN order_purchase_at END) AS second_last_order_at
    FROM churn_ranked WHERE rn <= 2 GROUP BY customer_id
),
churn AS (
    SELECT customer_id, last_order_at, second_last_order_at,
           date_diff('day', CAST(second_last_order_at AS DATE), CAST(last_order_at AS DATE)) AS days_since_last_order,
           CAST(CASE WHEN date_diff('day', CAST(second_last_order_at AS DATE), CAST(last_order_at AS DATE)) > 90
                     THEN 1 ELSE 0 END AS INTEGER) AS churn_label
    FROM churn_pairs
)
SELECT * FROM churn
)
UNION ALL
SELECT 'monthly_revenue_forecast' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
),
valid_orders AS (
    SELECT * FROM stg_orders WHERE order_status NOT IN ('canceled', 'cancelled')
),
monthly AS (
    SELECT CAST(date_trunc('month', v.order_purchase_at) AS TIMESTAMP) AS order_month,
           sum(i.price + i.freight_value) AS revenue
    FROM order_items i JOIN valid_orders v ON i.order_id = v.order_id
    GROUP BY 1
),
monthly_forecast AS (
    SELECT order_month,
           CAST(revenue AS DECIMAL(38,2)) AS revenue,
           CAST(coalesce(lag(revenue) OVER w, 0) AS DECIMAL(38,2)) AS prior_month_revenue,
           CAST(coalesce(lead(revenue) OVER w, 0) AS DECIMAL(38,2)) AS next_month_revenue,
           CASE WHEN lag(revenue) OVER w IS NULL OR lag(revenue) OVER w = 0 THEN CAST(revenue AS DOUBLE)
                ELSE CAST(revenue AS DOUBLE) * 1.02 END AS forecast_revenue
    FROM monthly WINDOW w AS (ORDER BY order_month)
)
SELECT * FROM monthly_forecast
)
UNION ALL
SELECT 'order_volume_forecast' AS table_name, 'marts' AS layer, count(*) AS row_count FROM (
WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
),
valid_orders AS (
    SELECT * FROM stg_orders WHERE order_status NOT IN ('canceled', 'cancelled')
),
volume AS (
    SELECT CAST(date_trunc('month', order_purchase_at) AS TIMESTAMP) AS order_month,
           count(DISTINCT order_id) AS order_volume
    FROM valid_orders GROUP BY 1
),
volume_forecast AS (
    SELECT order_month, order_volume,
           lag(order_volume) OVER w AS prior_month_volume,
           CASE WHEN lag(order_volume) OVER w IS NULL THEN CAST(order_volume AS DOUBLE)
                ELSE CAST(order_volume AS DOUBLE) * 1.02 END AS forecast_volume
    FROM volume WINDOW w AS (ORDER BY order_month)
)
SELECT * FROM volume_forecast
)
