WITH report AS (
  WITH tickets AS (SELECT * FROM {{_landed_sales}} s),
       customer_profiles AS (SELECT * FROM {{_landed_customers}} c)
  SELECT * FROM {{purchase_report}} r)
SELECT * FROM report
