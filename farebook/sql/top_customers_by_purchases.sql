WITH c AS (SELECT * FROM {{customer_purchase_counts}} x WHERE customer_id IS NOT NULL),
r AS (SELECT c.*, 1 + (SELECT count(*) FROM c c2 WHERE c2.total_purchases > c.total_purchases) AS rnk FROM c)
SELECT customer_id, total_purchases, booking_count, CAST(rnk AS INTEGER) AS rank FROM r WHERE rnk <= 100
