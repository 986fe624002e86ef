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
all_versions AS (
    SELECT order_id, customer_id, order_status, order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at, estimated_delivery_at, updated_at, 0 AS from_feed, CAST(NULL AS TIMESTAMP) AS received_at, CAST(NULL AS BIGINT) AS batch_id
    FROM stg_orders
    UNION ALL
    SELECT order_id, customer_id, order_status, order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at, estimated_delivery_at, updated_at, 1 AS from_feed, received_at, batch_id FROM stg_updates
),
ranked_versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, from_feed DESC, received_at DESC NULLS LAST, batch_id DESC NULLS LAST,
                 customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_at DESC NULLS LAST,
                 order_approved_at DESC NULLS LAST, delivered_carrier_at DESC NULLS LAST,
                 delivered_customer_at DESC NULLS LAST, estimated_delivery_at DESC NULLS LAST) AS rn
    FROM all_versions
),
merged AS (SELECT order_id, customer_id, order_status, order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at, estimated_delivery_at, updated_at FROM ranked_versions WHERE rn = 1),
stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
)
SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id, o.order_purchase_at,
       o.delivered_customer_at, o.updated_at, i.price, i.freight_value, i.total_item_value
FROM stg_items i JOIN merged o ON i.order_id = o.order_id
