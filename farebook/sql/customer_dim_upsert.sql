WITH base AS (
  SELECT customer_id, signup_date, signup_month, age FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY age DESC NULLS LAST, signup_date DESC NULLS LAST, signup_month DESC NULLS LAST) AS rn
    FROM customer_profiles WHERE customer_id IS NOT NULL) b
  WHERE rn = 1),
changes AS (SELECT DISTINCT update_id, customer_id, updated_at, upper(change_kind) AS kind, signup_date, signup_month, age
            FROM profile_updates WHERE customer_id IS NOT NULL AND upper(change_kind) IN ('UPSERT', 'DELETE')),
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_id DESC) AS rn
                           FROM changes) c WHERE rn = 1),
merged AS (
  SELECT coalesce(b.customer_id, w.customer_id) AS customer_id,
         CASE WHEN w.customer_id IS NOT NULL THEN w.signup_date ELSE b.signup_date END AS signup_date,
         CASE WHEN w.customer_id IS NOT NULL THEN w.signup_month ELSE b.signup_month END AS signup_month,
         CASE WHEN w.customer_id IS NOT NULL THEN w.age ELSE b.age END AS age
  FROM base b FULL JOIN winners w ON b.customer_id = w.customer_id
  WHERE w.kind IS NULL OR w.kind <> 'DELETE')
SELECT customer_id, signup_date, signup_month,
       coalesce(CAST(age AS VARCHAR), 'Não Informado') AS age,
       CASE WHEN age <= 17 THEN '1-17'
            WHEN age >= 18 AND age <= 29 THEN '18-29'
            WHEN age >= 30 AND age <= 39 THEN '30-39'
            WHEN age >= 40 AND age <= 49 THEN '40-49'
            WHEN age >= 50 AND age <= 60 THEN '50-60'
            WHEN age > 60 THEN '+60'
            ELSE 'Não Classificado' END AS age_band
FROM merged
