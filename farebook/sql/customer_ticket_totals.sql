SELECT customer_id,
       CAST(sum(approved_tickets) AS BIGINT) AS approved_tickets,
       CAST(sum(canceled_tickets) AS BIGINT) AS canceled_tickets
FROM {{allocate_ticket_counts}} a
GROUP BY customer_id
