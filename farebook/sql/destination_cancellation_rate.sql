SELECT destination, CAST(a AS BIGINT) AS approved_rows, CAST(c AS BIGINT) AS canceled_rows,
       CASE WHEN a + c > 0 THEN c / (a + c) END AS cancel_share
FROM (SELECT destination, count(*) FILTER (WHERE sale_status = 'SALE_APPROVED') AS a, count(*) FILTER (WHERE sale_status = 'SALE_CANCELED') AS c
      FROM {{_filled_tickets}} t GROUP BY destination) x
