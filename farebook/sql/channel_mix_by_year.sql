WITH p AS (SELECT * FROM {{purchases}} x WHERE purchase_date IS NOT NULL),
g AS (SELECT CAST(year(purchase_date) AS INTEGER) AS year, purchase_type, count(*) AS purchase_rows,
             count(DISTINCT customer_id) AS buyers FROM p GROUP BY 1, 2),
y AS (SELECT CAST(year(purchase_date) AS INTEGER) AS year, count(*) AS n FROM p GROUP BY 1)
SELECT g.year, g.purchase_type, CAST(g.purchase_rows AS BIGINT) AS purchase_rows, CAST(g.buyers AS BIGINT) AS buyers,
       g.purchase_rows / y.n AS share
FROM g JOIN y ON g.year = y.year
