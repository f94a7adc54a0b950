SELECT customer_id, min(signup_date) AS signup_date
FROM customer_profiles c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.customer_id = c.customer_id)
GROUP BY customer_id
