SELECT review_id, order_id, review_score,
       trim(review_comment_title, ' ') AS review_title,
       trim(review_comment_message, ' ') AS review_message,
       CAST(review_creation_date AS TIMESTAMP) AS review_created_at,
       CAST(review_answer_timestamp AS TIMESTAMP) AS review_answered_at
FROM order_reviews
