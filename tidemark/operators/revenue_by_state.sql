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
