WITH g AS (SELECT destination, CAST(year(purchase_date) AS INTEGER) AS year, count(*) AS approved_rows
           FROM {{_filled_tickets}} t WHERE sale_status = 'SALE_APPROVED' AND purchase_date IS NOT NULL GROUP BY 1, 2)
SELECT g.destination, g.year, CAST(g.approved_rows AS BIGINT) AS approved_rows,
       CAST(coalesce(p.approved_rows, 0) AS BIGINT) AS prior_rows,
       CASE WHEN coalesce(p.approved_rows, 0) > 0 THEN (g.approved_rows - p.approved_rows) / p.approved_rows END AS growth
FROM g LEFT JOIN g p ON p.destination = g.destination AND p.year = g.year - 1
