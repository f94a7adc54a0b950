SELECT customer_id, sale_id, booking_ref, purchase_date
FROM {{ticket_sequence}} s
WHERE ticket_seq = 1
