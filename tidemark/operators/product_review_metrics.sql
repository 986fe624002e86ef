SELECT i.product_id,
       count(r.review_id) AS review_count,
       avg(CAST(r.review_score AS DOUBLE)) AS avg_review_score,
       count(*) FILTER (WHERE r.review_score <= 2) AS negative_review_count,
       CASE WHEN count(r.review_id) = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE r.review_score <= 2) AS DOUBLE) / count(r.review_id) END AS negative_review_ratio
FROM order_reviews r JOIN order_items i ON r.order_id = i.order_id
GROUP BY i.product_id
