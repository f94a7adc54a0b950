SELECT customer_id, CAST(count(*) AS BIGINT) AS ticket_rows,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date
FROM tickets t
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = t.customer_id)
GROUP BY customer_id
