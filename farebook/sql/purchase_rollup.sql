WITH alloc AS (SELECT * FROM {{allocate_ticket_counts}} a),
flags AS (SELECT sale_id, is_first_purchase FROM {{flag_first_purchase}} f),
tot AS (SELECT * FROM {{customer_purchase_counts}} c),
t AS (SELECT * FROM {{_filled_tickets}} x),
alloc_n AS (SELECT *, row_number() OVER (PARTITION BY sale_id) AS k FROM alloc),
flags_n AS (SELECT *, row_number() OVER (PARTITION BY sale_id) AS k FROM flags),
t_n AS (SELECT *, row_number() OVER (PARTITION BY sale_id) AS k FROM t),
rows_ AS (
  SELECT t_n.customer_id, t_n.booking_ref, t_n.purchase_date, t_n.destination, t_n.purchase_month, t_n.purchase_type,
         f.is_first_purchase, tot.total_purchases, a.approved_tickets, a.canceled_tickets
  FROM t_n
  JOIN alloc_n a ON a.sale_id = t_n.sale_id AND a.k = t_n.k
  JOIN flags_n f ON f.sale_id = t_n.sale_id AND f.k = t_n.k
  LEFT JOIN tot ON tot.customer_id = t_n.customer_id)
SELECT customer_id, booking_ref, purchase_date, destination, purchase_month, purchase_type,
       is_first_purchase, total_purchases,
       CAST(sum(approved_tickets) AS BIGINT) AS approved_tickets,
       CAST(sum(canceled_tickets) AS BIGINT) AS canceled_tickets
FROM rows_
GROUP BY customer_id, booking_ref, purchase_date, destination, purchase_month, purchase_type, is_first_purchase, total_purchases
