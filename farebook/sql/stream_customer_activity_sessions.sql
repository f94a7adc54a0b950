WITH t AS (SELECT customer_id, landed_at, booking_ref FROM tickets WHERE customer_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) IS NULL
                       OR landed_at - lag(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session FROM t),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY landed_at) AS session_no FROM g)
SELECT customer_id, min(landed_at) AS session_start, max(landed_at) AS session_end,
       CAST(count(*) AS BIGINT) AS ticket_rows, CAST(count(DISTINCT booking_ref) AS BIGINT) AS bookings
FROM s GROUP BY customer_id, session_no
