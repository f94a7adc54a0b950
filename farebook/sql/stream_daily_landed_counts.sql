SELECT date_trunc('day', timezone('UTC', landed_at)) AS window_start, sale_status, CAST(count(*) AS BIGINT) AS row_count
FROM tickets GROUP BY 1, 2
