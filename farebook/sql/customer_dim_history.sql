WITH changes AS (SELECT DISTINCT update_id, customer_id, updated_at, upper(change_kind) AS kind, signup_date, signup_month, age
                 FROM profile_updates WHERE customer_id IS NOT NULL AND upper(change_kind) IN ('UPSERT', 'DELETE'))
SELECT customer_id, update_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, update_id) AS valid_to,
       kind = 'DELETE' AS is_deleted, signup_date, signup_month, age
FROM changes
