SELECT t.sale_id, t.customer_id, t.booking_ref, c.total_purchases
FROM tickets t
LEFT JOIN {{customer_purchase_counts}} c ON t.customer_id = c.customer_id
