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
