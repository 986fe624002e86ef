WITH item_totals AS (
    SELECT order_id, sum(price + freight_value) AS items_total FROM order_items GROUP BY order_id
),
payment_totals AS (
    SELECT order_id, sum(payment_value) AS paid_total FROM order_payments GROUP BY order_id
),
totals AS (
    SELECT order_id, coalesce(items_total, 0) AS items_total, coalesce(paid_total, 0) AS paid_total
    FROM item_totals FULL JOIN payment_totals USING (order_id)
)
SELECT t.order_id, o.order_id IS NOT NULL AS is_known, o.order_status, t.items_total, t.paid_total,
       t.paid_total - t.items_total AS difference
FROM totals t LEFT JOIN shop_orders o ON o.order_id = t.order_id
WHERE t.paid_total <> t.items_total
