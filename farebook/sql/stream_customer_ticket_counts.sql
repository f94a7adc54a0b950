SELECT customer_id,
       CAST(count(*) FILTER (WHERE sale_status = 'SALE_APPROVED') AS BIGINT) AS approved_rows,
       CAST(count(*) FILTER (WHERE sale_status = 'SALE_CANCELED') AS BIGINT) AS canceled_rows,
       max(landed_at) AS last_landed_at
FROM tickets GROUP BY customer_id
