SELECT sale_id, customer_id, purchase_date, landed_at, lag_days FROM (
  SELECT *, CAST(date_diff('day', purchase_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS lag_days
  FROM tickets WHERE purchase_date IS NOT NULL) x
WHERE lag_days > 30
