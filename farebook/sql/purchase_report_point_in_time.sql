WITH p AS (SELECT *, row_number() OVER () AS n FROM {{purchases}} x WHERE purchase_date >= DATE '2024-01-01'),
c AS (SELECT DISTINCT customer_id, update_id, updated_at, upper(change_kind) AS kind, age FROM profile_updates
      WHERE customer_id IS NOT NULL AND upper(change_kind) IN ('UPSERT', 'DELETE')),
held AS (SELECT p.n, c.kind, c.age, row_number() OVER (PARTITION BY p.n ORDER BY c.updated_at DESC, c.update_id DESC) AS k
         FROM p JOIN c ON c.customer_id = p.customer_id AND c.updated_at < p.purchase_date + INTERVAL 1 DAY),
base AS (SELECT customer_id, max(age) AS age FROM customer_profiles WHERE customer_id IS NOT NULL GROUP BY 1),
aged AS (SELECT p.*, h.kind, b.customer_id AS known, CASE WHEN h.kind IS NULL THEN b.age ELSE h.age END AS age
         FROM p LEFT JOIN held h ON h.n = p.n AND h.k = 1 LEFT JOIN base b ON b.customer_id = p.customer_id)
SELECT customer_id, booking_ref, destination, purchase_date, purchase_month, purchase_type,
       CASE WHEN kind = 'DELETE' OR (kind IS NULL AND known IS NULL) THEN NULL
            ELSE coalesce((SELECT band_label FROM age_bands g
                           WHERE a.age >= coalesce(g.min_age, a.age) AND a.age <= coalesce(g.max_age, a.age)), 'Não Classificado')
       END AS age_band,
       approved_tickets, canceled_tickets, purchase_class
FROM aged a
