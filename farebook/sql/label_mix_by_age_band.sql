SELECT d.age_band, p.purchase_class, CAST(count(*) AS BIGINT) AS purchase_rows,
       CAST(count(DISTINCT p.customer_id) AS BIGINT) AS buyers
FROM {{purchases}} p LEFT JOIN {{customer_dim}} d ON p.customer_id = d.customer_id
GROUP BY d.age_band, p.purchase_class
