-- People by month of first purchase: how many come back after how many months.
WITH visit AS (
  SELECT customer_unique_id AS person, order_id, DATE_TRUNC('month', order_purchase_timestamp) AS month
  FROM shop_orders JOIN shop_customers USING (customer_id)
), visits AS (
  SELECT *, MIN(month) OVER (PARTITION BY person) AS cohort FROM visit
), paid AS (
  SELECT order_id, SUM(payment_value) AS value FROM order_payments GROUP BY 1
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(DATE_DIFF('month', cohort, month) AS INTEGER) AS months_since,
       ANY_VALUE(cohort_size) AS cohort_size, COUNT(DISTINCT person) AS nb_customers, COUNT(*) AS nb_orders,
       CAST(COALESCE(SUM(value), 0) AS DOUBLE) AS revenue,
       100.0 * COUNT(DISTINCT person) / ANY_VALUE(cohort_size) AS retention_pct
FROM visits
JOIN (SELECT cohort, COUNT(DISTINCT person) AS cohort_size FROM visits GROUP BY 1) USING (cohort)
LEFT JOIN paid USING (order_id)
GROUP BY cohort, month
