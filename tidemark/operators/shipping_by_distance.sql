WITH places AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(median(geolocation_lat)) AS lat, radians(median(geolocation_lng)) AS lng
    FROM geolocation GROUP BY geolocation_zip_code_prefix
),
shipped AS (
    SELECT i.freight_value,
           date_diff('day', CAST(o.order_purchase_timestamp AS TIMESTAMP), CAST(o.order_delivered_customer_date AS TIMESTAMP)) AS days,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)))) AS distance,
           a.lat + b.lat IS NOT NULL AS located
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN places a ON a.zip = c.customer_zip_code_prefix
    LEFT JOIN places b ON b.zip = s.seller_zip_code_prefix
    WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'cancelled')
)
SELECT CASE WHEN located THEN CAST(floor(distance / 100) * 100 AS BIGINT) END AS distance_band_km,
       count(*) AS items, avg(CAST(freight_value AS DOUBLE)) AS average_freight, avg(days) AS average_delivery_days
FROM shipped
GROUP BY 1
