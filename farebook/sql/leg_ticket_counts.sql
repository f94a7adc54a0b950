SELECT customer_id, booking_ref, purchase_type, destination,
       CAST(sum(CASE WHEN sale_status = 'SALE_APPROVED' THEN 1 ELSE 0 END) AS BIGINT) AS approved_count,
       CAST(sum(CASE WHEN sale_status = 'SALE_CANCELED' THEN 1 ELSE 0 END) AS BIGINT) AS canceled_count
FROM {{_filled_tickets}} t
GROUP BY customer_id, booking_ref, purchase_type, destination
