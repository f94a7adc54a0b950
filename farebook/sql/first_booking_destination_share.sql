WITH s AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date ASC NULLS FIRST, sale_id) AS rn
           FROM {{_filled_tickets}} t WHERE customer_id IS NOT NULL),
n AS (SELECT count(DISTINCT customer_id) AS n FROM tickets WHERE customer_id IS NOT NULL)
SELECT destination, CAST(count(*) AS BIGINT) AS customers, count(*) / any_value(n.n) AS share
FROM s, n WHERE rn = 1 GROUP BY destination
