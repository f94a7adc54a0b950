SELECT sale_id, customer_id, booking_ref, purchase_date,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date ASC NULLS FIRST, sale_id) AS INTEGER) AS ticket_seq
FROM tickets
