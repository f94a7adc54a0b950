WITH latest AS (SELECT customer_id, upper(change_kind) AS kind,
                       row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) AS rn
                FROM profile_updates
                WHERE customer_id IS NOT NULL AND upper(change_kind) IN ('UPSERT', 'DELETE'))
SELECT * FROM {{build_purchases}} p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.rn = 1 AND l.kind = 'DELETE' AND l.customer_id = p.customer_id)
