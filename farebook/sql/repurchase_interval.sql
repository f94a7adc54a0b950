WITH v AS (SELECT customer_id, booking_ref FROM {{booking_net_status}} b
           WHERE is_valid = 1 AND customer_id IS NOT NULL AND booking_ref IS NOT NULL),
d AS (SELECT customer_id, booking_ref, min(purchase_date) AS booking_date FROM tickets
      WHERE customer_id IS NOT NULL AND booking_ref IS NOT NULL GROUP BY 1, 2),
vb AS (SELECT v.customer_id, d.booking_date FROM v JOIN d USING (customer_id, booking_ref) WHERE d.booking_date IS NOT NULL),
g AS (SELECT customer_id, date_diff('day', lag(booking_date) OVER (PARTITION BY customer_id ORDER BY booking_date), booking_date) AS gap
      FROM vb)
SELECT customer_id, CAST(count(*) AS BIGINT) AS valid_bookings, CAST(min(gap) AS INTEGER) AS min_gap,
       CAST(max(gap) AS INTEGER) AS max_gap, CAST(median(gap) AS DOUBLE) AS median_gap
FROM g GROUP BY customer_id HAVING count(*) >= 2
