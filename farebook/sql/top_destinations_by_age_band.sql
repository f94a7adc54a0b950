WITH a AS (SELECT * FROM {{_filled_tickets}} t WHERE sale_status = 'SALE_APPROVED'),
bands AS (SELECT DISTINCT customer_id, age_band FROM {{customer_dim}} d WHERE customer_id IS NOT NULL),
g AS (SELECT b.age_band, a.destination, count(*) AS approved_rows
      FROM a LEFT JOIN bands b ON a.customer_id = b.customer_id GROUP BY b.age_band, a.destination),
r AS (SELECT *, rank() OVER (PARTITION BY age_band ORDER BY approved_rows DESC) AS rnk FROM g)
SELECT age_band, destination, CAST(approved_rows AS BIGINT) AS approved_rows, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 5
