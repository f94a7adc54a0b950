WITH v AS (SELECT customer_id, booking_ref FROM {{booking_net_status}} b
           WHERE is_valid = 1 AND customer_id IS NOT NULL AND booking_ref IS NOT NULL),
d AS (SELECT customer_id, booking_ref, date_trunc('month', min(purchase_date)) AS m FROM tickets GROUP BY 1, 2),
m AS (SELECT DISTINCT customer_id, m FROM v JOIN d USING (customer_id, booking_ref) WHERE m IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM m GROUP BY 1),
size AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_after,
       any_value(customers) AS cohort_customers, count(*) AS buyers, count(*) / any_value(customers) AS retention
FROM m JOIN c USING (customer_id) JOIN size USING (cohort) GROUP BY cohort, m
