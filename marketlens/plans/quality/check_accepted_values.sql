SELECT payment_type AS value, COUNT(*)::BIGINT AS n_records FROM order_payments
WHERE payment_type IS NOT NULL
  AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
GROUP BY payment_type
