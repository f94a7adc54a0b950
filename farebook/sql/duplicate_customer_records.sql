WITH c AS (SELECT * FROM customer_profiles WHERE customer_id IS NOT NULL),
v AS (SELECT customer_id, count(*) AS versions FROM (SELECT DISTINCT * FROM c) d GROUP BY customer_id)
SELECT c.customer_id, CAST(count(*) AS BIGINT) AS copies, CAST(any_value(v.versions) AS BIGINT) AS versions,
       any_value(v.versions) > 1 AS conflicting
FROM c JOIN v ON c.customer_id = v.customer_id
GROUP BY c.customer_id HAVING count(*) >= 2
