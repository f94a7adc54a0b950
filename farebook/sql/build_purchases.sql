WITH r AS (SELECT *, CASE WHEN approved_tickets + canceled_tickets > 0 THEN 1 ELSE 0 END AS s FROM {{purchase_rollup}} x)
SELECT customer_id, booking_ref, purchase_date, destination, purchase_month, purchase_type,
       approved_tickets, canceled_tickets,
       CASE
         WHEN total_purchases = 0 AND s = 0 THEN 'Sem Compra'
         WHEN total_purchases = 1 AND s = 1 AND is_first_purchase THEN 'Primeira Compra(Única)'
         WHEN total_purchases = 1 AND s = 0 AND is_first_purchase THEN 'Primeira Compra(Cancelada)'
         WHEN total_purchases = 1 AND s = 0 AND NOT is_first_purchase THEN 'Compra Cancelada(Recompra)'
         WHEN total_purchases = 1 AND s = 1 AND NOT is_first_purchase THEN 'Compra Única(Recompra)'
         WHEN total_purchases > 1 AND s = 0 AND NOT is_first_purchase THEN 'Compra Cancelada'
         WHEN total_purchases > 1 AND s = 0 AND is_first_purchase THEN 'Primeira Compra(Cancelada)'
         WHEN total_purchases > 1 AND s = 1 AND is_first_purchase THEN 'Primeira Compra'
         WHEN total_purchases > 1 AND s = 1 AND NOT is_first_purchase THEN 'Recompra'
       END AS purchase_class
FROM r
