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
)
, units AS (
    SELECT p.product_id, count(x.product_id) AS units
    FROM products p
    LEFT JOIN (SELECT i.product_id FROM order_items i JOIN valid_orders v ON i.order_id = v.order_id) x
           ON p.product_id = x.product_id
    GROUP BY p.product_id
),
best AS (SELECT 'best' AS direction, row_number() OVER (ORDER BY units DESC, product_id) AS r, product_id, units FROM units),
worst AS (SELECT 'worst' AS direction, row_number() OVER (ORDER BY units ASC, product_id) AS r, product_id, units FROM units)
SELECT direction, CAST(r AS INTEGER) AS rank, product_id, units FROM best WHERE r <= 10
UNION ALL
SELECT direction, CAST(r AS INTEGER) AS rank, product_id, units FROM worst WHERE r <= 10
