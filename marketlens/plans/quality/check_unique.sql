SELECT review_id AS value, COUNT(*)::BIGINT AS n_records FROM order_reviews
WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1
