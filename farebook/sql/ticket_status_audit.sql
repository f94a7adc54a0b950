SELECT sale_status, CAST(count(*) AS BIGINT) AS row_count,
       coalesce(sale_status IN ('SALE_APPROVED', 'SALE_CANCELED'), false) AS recognised
FROM tickets GROUP BY sale_status
