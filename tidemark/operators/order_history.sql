WITH deliveries AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date, 0 AS from_feed,
           CAST(NULL AS TIMESTAMP) AS received_at, CAST(NULL AS BIGINT) AS batch_id
    FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date, 1, received_at, batch_id
    FROM order_updates
),
typed AS (
    SELECT order_id, customer_id, order_status,
           CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
           CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
           CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
           CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at,
           from_feed, received_at, batch_id
    FROM deliveries
),
ranked AS (
    SELECT *,
           row_number() OVER same AS place,
           count(*) OVER (PARTITION BY order_id, customer_id, order_status, order_purchase_at, order_approved_at,
                          delivered_carrier_at, delivered_customer_at, estimated_delivery_at) AS deliveries,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS valid_from
    FROM typed
    WINDOW same AS (
        PARTITION BY order_id, customer_id, order_status, order_purchase_at, order_approved_at, delivered_carrier_at,
                     delivered_customer_at, estimated_delivery_at
        ORDER BY from_feed DESC, received_at DESC NULLS LAST, batch_id DESC NULLS LAST)
)
SELECT order_id, CAST(row_number() OVER versions AS INTEGER) AS version, customer_id, order_status, order_purchase_at,
       order_approved_at, delivered_carrier_at, delivered_customer_at, estimated_delivery_at, valid_from,
       lead(valid_from) OVER versions AS valid_to, lead(1) OVER versions IS NULL AS is_current, deliveries
FROM ranked
WHERE place = 1
WINDOW versions AS (
    PARTITION BY order_id
    ORDER BY valid_from NULLS FIRST, from_feed, received_at NULLS FIRST, batch_id NULLS FIRST, customer_id NULLS FIRST,
             order_status NULLS FIRST, order_purchase_at NULLS FIRST, order_approved_at NULLS FIRST,
             delivered_carrier_at NULLS FIRST, delivered_customer_at NULLS FIRST, estimated_delivery_at NULLS FIRST)
