-- In how many bad and good reviews each word stands.
WITH text AS (
  SELECT review_score <= 2 AS bad,
         LIST_DISTINCT(REGEXP_EXTRACT_ALL(LOWER(CONCAT_WS(' ', review_comment_title, review_comment_message)), '[\pL\pM]+')) AS words
  FROM order_reviews
  WHERE review_score IN (1, 2, 4, 5)
), size AS (
  SELECT COUNT(*) FILTER (bad) AS bad, COUNT(*) FILTER (NOT bad) AS good FROM text WHERE LEN(words) > 0
), word AS (
  SELECT UNNEST(words) AS word, bad FROM text
), counted AS (
  SELECT word, COUNT(*) FILTER (bad) AS nb_bad, COUNT(*) FILTER (NOT bad) AS nb_good FROM word GROUP BY 1
)
SELECT word, nb_bad, nb_good,
       (nb_bad / NULLIF(CAST(size.bad AS DOUBLE), 0)) / NULLIF(nb_good / NULLIF(CAST(size.good AS DOUBLE), 0), 0) AS lift
FROM counted, size
