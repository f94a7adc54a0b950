WITH t AS (SELECT * FROM {{_filled_tickets}} x),
legs AS (
  SELECT customer_id, booking_ref, purchase_type, destination,
         sum(CASE WHEN sale_status = 'SALE_APPROVED' THEN 1 ELSE 0 END) AS la,
         sum(CASE WHEN sale_status = 'SALE_CANCELED' THEN 1 ELSE 0 END) AS lc
  FROM t GROUP BY customer_id, booking_ref, purchase_type, destination),
numbered AS (
  SELECT t.*, row_number() OVER (PARTITION BY customer_id, booking_ref, purchase_type, destination ORDER BY sale_id) AS rn
  FROM t)
SELECT n.sale_id, n.customer_id, n.booking_ref, n.purchase_type, n.destination,
       CAST(CASE WHEN n.rn = 1 THEN l.la ELSE 0 END AS BIGINT) AS approved_tickets,
       CAST(CASE WHEN n.rn = 1 THEN -l.lc ELSE 0 END AS BIGINT) AS canceled_tickets
FROM numbered n
LEFT JOIN legs l
  ON n.customer_id = l.customer_id AND n.booking_ref = l.booking_ref
 AND n.purchase_type = l.purchase_type AND n.destination = l.destination
