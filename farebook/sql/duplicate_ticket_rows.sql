SELECT sale_id, CAST(count(*) AS BIGINT) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets t2 WHERE t2.sale_id = t.sale_id)) = 1 AS identical
FROM tickets t GROUP BY sale_id HAVING count(*) >= 2
