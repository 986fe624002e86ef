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
, last_month AS (SELECT max(order_month) AS m FROM monthly)
SELECT CAST(l.m + INTERVAL 1 MONTH AS TIMESTAMP) AS forecast_month,
       CAST(x.revenue AS DOUBLE) * 1.02 AS revenue_forecast,
       CAST(v.order_volume AS DOUBLE) * 1.02 AS volume_forecast
FROM last_month l JOIN monthly x ON x.order_month = l.m LEFT JOIN volume v ON v.order_month = l.m
