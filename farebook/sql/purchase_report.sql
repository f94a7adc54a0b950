SELECT p.customer_id, p.booking_ref, p.destination, p.purchase_date, p.purchase_month, p.purchase_type,
       d.age_band, p.approved_tickets, p.canceled_tickets, p.purchase_class
FROM {{purchases}} p
LEFT JOIN {{customer_dim}} d ON p.customer_id = d.customer_id
WHERE year(p.purchase_date) >= 2024
