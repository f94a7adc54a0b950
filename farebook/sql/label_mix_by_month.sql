SELECT purchase_month, purchase_class, CAST(count(*) AS BIGINT) AS purchase_rows,
       CAST(sum(approved_tickets) AS BIGINT) AS approved_tickets, CAST(sum(canceled_tickets) AS BIGINT) AS canceled_tickets
FROM {{purchases}} p GROUP BY purchase_month, purchase_class
