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
, bought AS (
    SELECT DISTINCT v.customer_id, i.product_id FROM order_items i JOIN valid_orders v ON i.order_id = v.order_id
),
both_ways AS (
    SELECT product_a AS p, product_b AS q, pair_orders FROM pairs
    UNION ALL
    SELECT product_b AS p, product_a AS q, pair_orders FROM pairs
),
scored AS (
    SELECT b.customer_id, w.q AS product_id, sum(w.pair_orders) AS score
    FROM bought b JOIN both_ways w ON b.product_id = w.p GROUP BY 1, 2
),
fresh AS (
    SELECT * FROM scored s
    WHERE score > 0
      AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id)
),
ranked AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS r, product_id, score
    FROM fresh
)
SELECT customer_id, CAST(r AS INTEGER) AS rank, product_id, CAST(score AS BIGINT) AS score FROM ranked WHERE r <= 5
