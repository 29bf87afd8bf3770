SELECT COUNT(*)::BIGINT AS nb_rows, COUNT(DISTINCT customer_id)::BIGINT AS nb_customer_ids,
       COUNT(DISTINCT customer_unique_id)::BIGINT AS nb_people
FROM shop_customers
