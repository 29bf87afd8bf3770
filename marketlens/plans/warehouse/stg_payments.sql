SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       COALESCE(payment_value = 0 AND payment_type = 'voucher', FALSE) AS is_zero_value_voucher
FROM order_payments
