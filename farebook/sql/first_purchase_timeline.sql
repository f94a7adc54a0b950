SELECT customer_id, purchase_date, is_first_purchase
FROM {{flag_first_purchase}} f
ORDER BY customer_id ASC NULLS FIRST, purchase_date ASC NULLS FIRST
