WITH ranked AS (
  SELECT customer_id, signup_month,
         row_number() OVER (PARTITION BY customer_id ORDER BY signup_date ASC NULLS LAST, signup_month ASC NULLS LAST) AS rn
  FROM customer_profiles WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, signup_month FROM ranked WHERE rn = 1),
j AS (SELECT c.signup_month, coalesce(p.total_purchases, 0) AS total
      FROM cohorts c LEFT JOIN {{customer_purchase_counts}} p ON c.customer_id = p.customer_id)
SELECT signup_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE total >= 1) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE total >= 2) AS BIGINT) AS repeaters,
       CASE WHEN count(*) FILTER (WHERE total >= 1) > 0 THEN count(*) FILTER (WHERE total >= 2) / count(*) FILTER (WHERE total >= 1) END AS repeat_rate
FROM j GROUP BY signup_month
