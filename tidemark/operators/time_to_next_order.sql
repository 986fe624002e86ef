WITH kept AS (
    SELECT c.customer_unique_id AS person, lower(trim(c.customer_state, ' ')) AS customer_state, o.order_id,
           CAST(o.order_purchase_timestamp AS TIMESTAMP) AS bought_at
    FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'cancelled')
),
followed AS (SELECT *, lead(bought_at) OVER (PARTITION BY person ORDER BY bought_at, order_id) AS next_at FROM kept),
waits AS (
    SELECT customer_state, next_at IS NOT NULL AS ended,
           date_diff('day', bought_at, coalesce(next_at, (SELECT max(bought_at) FROM kept))) AS days
    FROM followed
),
returns AS (SELECT customer_state, days, count(*) AS returned FROM waits WHERE ended GROUP BY ALL),
risks AS (
    SELECT r.customer_state, r.days, r.returned,
           (SELECT count(*) FROM waits w WHERE w.customer_state = r.customer_state AND w.days >= r.days) AS at_risk
    FROM returns r
)
SELECT customer_state, CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS waiting_share
FROM risks
