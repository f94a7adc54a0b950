SELECT DISTINCT customer_id, total_purchases FROM {{attach_total_purchases}} a
