SELECT sale_id, customer_id, booking_ref, purchase_date, purchase_month,
       coalesce(destination, 'Não Informado') AS destination, purchase_type, sale_status
FROM tickets
