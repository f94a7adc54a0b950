SELECT CASE WHEN age <= 17 THEN '1-17'
            WHEN age >= 18 AND age <= 29 THEN '18-29'
            WHEN age >= 30 AND age <= 39 THEN '30-39'
            WHEN age >= 40 AND age <= 49 THEN '40-49'
            WHEN age >= 50 AND age <= 60 THEN '50-60'
            WHEN age > 60 THEN '+60'
            ELSE 'Não Classificado' END AS age_band,
       CAST(count(*) AS BIGINT) AS customers, min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age
FROM customer_profiles GROUP BY 1
