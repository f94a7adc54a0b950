SELECT customer_id, CAST(count(*) AS BIGINT) AS booking_count, CAST(sum(is_valid) AS BIGINT) AS total_purchases
FROM {{booking_net_status}} b
GROUP BY customer_id
