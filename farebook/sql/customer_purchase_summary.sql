SELECT t.customer_id, min(t.purchase_date) AS first_purchase_date, max(t.purchase_date) AS last_purchase_date,
       any_value(c.total_purchases) AS total_purchases,
       CAST(count(*) FILTER (WHERE t.sale_status = 'SALE_APPROVED') AS BIGINT) AS approved_rows,
       CAST(count(*) FILTER (WHERE t.sale_status = 'SALE_CANCELED') AS BIGINT) AS canceled_rows,
       EXISTS (SELECT 1 FROM customer_profiles p WHERE p.customer_id = t.customer_id) AS in_register
FROM tickets t LEFT JOIN {{customer_purchase_counts}} c ON t.customer_id = c.customer_id
WHERE t.customer_id IS NOT NULL
GROUP BY t.customer_id
