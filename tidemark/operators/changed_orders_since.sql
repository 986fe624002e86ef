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
stg_updates AS (
    SELECT order_id, customer_id, order_status, order_purchase_at, order_approved_at, delivered_carrier_at,
           delivered_customer_at, estimated_delivery_at,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at,
           batch_id, received_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at,
               batch_id, received_at
        FROM order_updates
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
),
mark AS (SELECT max(updated_at) AS m FROM fact),
changed AS (
    SELECT u.* FROM stg_updates u, mark
    WHERE u.updated_at IS NOT NULL AND (mark.m IS NULL OR u.updated_at > mark.m)
)
SELECT * FROM changed
