WITH RECURSIVE e AS (SELECT DISTINCT customer_id, booking_ref FROM tickets WHERE customer_id IS NOT NULL AND booking_ref IS NOT NULL),
pairs AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM e a JOIN e b ON a.booking_ref = b.booking_ref),
reach(src, dst) AS (SELECT src, dst FROM pairs UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src),
comp AS (SELECT src AS customer_id, min(dst) AS component_id FROM reach GROUP BY src),
sizes AS (SELECT component_id, count(*) AS n FROM comp GROUP BY component_id)
SELECT c.customer_id, c.component_id, CAST(s.n AS BIGINT) AS component_size
FROM comp c JOIN sizes s USING (component_id) WHERE s.n >= 2
