SELECT purchase_month, purchase_type,
       CAST(count(*) FILTER (WHERE sale_status = 'SALE_APPROVED') AS BIGINT) AS approved_rows,
       CAST(count(*) FILTER (WHERE sale_status = 'SALE_CANCELED') AS BIGINT) AS canceled_rows,
       CAST(count(*) - count(*) FILTER (WHERE sale_status = 'SALE_APPROVED') - count(*) FILTER (WHERE sale_status = 'SALE_CANCELED') AS BIGINT) AS other_rows,
       CAST(count(DISTINCT CASE WHEN customer_id IS NOT NULL AND booking_ref IS NOT NULL
                                THEN CAST(customer_id AS VARCHAR) || '|' || booking_ref END) AS BIGINT) AS bookings
FROM tickets GROUP BY purchase_month, purchase_type
