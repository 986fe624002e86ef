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
