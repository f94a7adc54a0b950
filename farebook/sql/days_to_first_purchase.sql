WITH s AS (SELECT customer_id, min(signup_date) AS signup_date FROM customer_profiles
           WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY customer_id),
f AS (SELECT customer_id, min(purchase_date) AS first_purchase_date FROM tickets
      WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, s.signup_date, f.first_purchase_date,
       CAST(date_diff('day', s.signup_date, f.first_purchase_date) AS INTEGER) AS days
FROM s JOIN f ON s.customer_id = f.customer_id
