SELECT payment_type,
       COUNT(*)::BIGINT AS nb_payments,
       SUM(payment_value)::DOUBLE AS total_value,
       ROUND(100.0::DOUBLE * SUM(payment_value) / NULLIF(SUM(SUM(payment_value)) OVER (), 0), 6) AS value_pct,
       ROUND(AVG(payment_installments), 2) AS avg_installments
FROM order_payments
GROUP BY payment_type
ORDER BY total_value DESC NULLS LAST, payment_type
