SELECT customer_id, booking_ref,
       CAST(count(*) FILTER (WHERE sale_status = 'SALE_APPROVED') AS BIGINT) AS approved_count,
       CAST(count(*) FILTER (WHERE sale_status = 'SALE_CANCELED') AS BIGINT) AS canceled_count,
       CAST(CASE WHEN booking_ref IS NULL THEN count(*) FILTER (WHERE sale_status = 'SALE_APPROVED') > 0
                 ELSE count(*) FILTER (WHERE sale_status = 'SALE_APPROVED') > count(*) FILTER (WHERE sale_status = 'SALE_CANCELED') END AS INTEGER) AS is_valid
FROM tickets
WHERE sale_status IN ('SALE_APPROVED', 'SALE_CANCELED')
GROUP BY customer_id, booking_ref
