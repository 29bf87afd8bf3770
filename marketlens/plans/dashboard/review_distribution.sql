SELECT review_score, COUNT(*)::BIGINT AS nb_reviews FROM order_reviews
GROUP BY review_score ORDER BY review_score
