SELECT COUNT(*)::BIGINT AS nb_payments FROM order_payments WHERE payment_value <= 0
