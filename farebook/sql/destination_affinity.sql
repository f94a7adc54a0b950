WITH dim AS (SELECT * FROM {{build_destination_dim}} x),
o AS (SELECT DISTINCT t.customer_id, dim.main_destination AS d FROM tickets t JOIN dim USING (destination)
      WHERE t.customer_id IS NOT NULL AND t.sale_status = 'SALE_APPROVED'
        AND dim.main_destination NOT IN (SELECT main_destination FROM dim WHERE destination = 'Não Informado')),
n AS (SELECT d, count(*) AS customers FROM o GROUP BY 1)
SELECT a.d AS destination_a, b.d AS destination_b, any_value(na.customers) AS customers_a, any_value(nb.customers) AS customers_b,
       count(*) AS customers_both,
       count(*) * (SELECT count(DISTINCT customer_id) FROM o) / (any_value(na.customers) * any_value(nb.customers)) AS lift
FROM o a JOIN o b ON a.customer_id = b.customer_id AND a.d < b.d JOIN n na ON na.d = a.d JOIN n nb ON nb.d = b.d
GROUP BY a.d, b.d
