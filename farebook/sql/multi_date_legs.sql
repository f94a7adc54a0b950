SELECT customer_id, booking_ref, purchase_type, destination,
       CAST(count(DISTINCT purchase_date) AS BIGINT) AS date_count,
       min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM {{_filled_tickets}} t
WHERE customer_id IS NOT NULL AND booking_ref IS NOT NULL AND purchase_type IS NOT NULL
  AND sale_status = 'SALE_APPROVED' AND purchase_date IS NOT NULL
GROUP BY customer_id, booking_ref, purchase_type, destination
HAVING count(DISTINCT purchase_date) >= 2
