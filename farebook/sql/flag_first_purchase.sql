SELECT t.sale_id, t.customer_id, t.booking_ref, t.purchase_date,
       CASE WHEN t.customer_id IS NULL OR t.booking_ref IS NULL THEN NULL
            ELSE coalesce(t.booking_ref = f.booking_ref, false) END AS is_first_purchase
FROM tickets t
LEFT JOIN {{first_booking}} f ON t.customer_id = f.customer_id
