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
baskets AS (
    SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN valid_orders v ON i.order_id = v.order_id
),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
, per_product AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
total AS (SELECT count(DISTINCT order_id) AS b FROM baskets)
SELECT x.product_a, x.product_b, x.pair_orders,
       CAST(x.pair_orders AS DOUBLE) / t.b AS support,
       CAST(x.pair_orders AS DOUBLE) / na.n AS confidence_ab,
       CAST(x.pair_orders AS DOUBLE) / nb.n AS confidence_ba,
       (CAST(x.pair_orders AS DOUBLE) / t.b) / ((CAST(na.n AS DOUBLE) / t.b) * (CAST(nb.n AS DOUBLE) / t.b)) AS lift
FROM pairs x
JOIN per_product na ON na.product_id = x.product_a
JOIN per_product nb ON nb.product_id = x.product_b
CROSS JOIN total t
