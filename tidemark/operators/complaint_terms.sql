WITH written AS (
    SELECT row_number() OVER () AS review, order_id, review_score <= 2 AS is_poor,
           list_distinct(regexp_extract_all(lower(message), '[\p{L}\p{N}_]{2,}')) AS terms
    FROM (
        SELECT DISTINCT review_id, order_id, review_score, trim(review_comment_title, ' ') AS title,
               trim(review_comment_message, ' ') AS message, review_creation_date, review_answer_timestamp
        FROM order_reviews WHERE review_comment_message IS NOT NULL
    )
),
categories AS (
    SELECT DISTINCT i.order_id, coalesce(p.product_category_name, 'unknown') AS category
    FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
),
reviewed AS (SELECT review, category, is_poor, terms FROM written JOIN categories USING (order_id)),
totals AS (SELECT category, count(*) AS reviews, count(*) FILTER (WHERE is_poor) AS poor FROM reviewed GROUP BY category),
terms AS (
    SELECT category, term, count(*) FILTER (WHERE is_poor) AS poor_reviews, count(*) AS all_reviews
    FROM (SELECT category, is_poor, unnest(terms) AS term FROM reviewed) GROUP BY ALL
)
SELECT category, term, poor_reviews, all_reviews, (poor_reviews / poor) / (all_reviews / reviews) AS lift
FROM terms JOIN totals USING (category) WHERE poor_reviews > 0
