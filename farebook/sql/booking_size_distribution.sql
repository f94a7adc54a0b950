SELECT approved_seats, CAST(count(*) AS BIGINT) AS bookings FROM (
  SELECT customer_id, booking_ref, CAST(count(*) FILTER (WHERE sale_status = 'SALE_APPROVED') AS BIGINT) AS approved_seats
  FROM tickets WHERE customer_id IS NOT NULL AND booking_ref IS NOT NULL GROUP BY customer_id, booking_ref) b
GROUP BY approved_seats
