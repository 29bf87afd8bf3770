SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date AS review_created_at, review_answer_timestamp AS review_answered_at
FROM order_reviews
