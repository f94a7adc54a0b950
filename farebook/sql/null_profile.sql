SELECT 'tickets' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE sale_id IS NULL) AS sale_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                  count(*) FILTER (WHERE booking_ref IS NULL) AS booking_ref, count(*) FILTER (WHERE purchase_date IS NULL) AS purchase_date,
                  count(*) FILTER (WHERE purchase_month IS NULL) AS purchase_month, count(*) FILTER (WHERE destination IS NULL) AS destination,
                  count(*) FILTER (WHERE purchase_type IS NULL) AS purchase_type, count(*) FILTER (WHERE sale_status IS NULL) AS sale_status,
                  count(*) FILTER (WHERE landed_at IS NULL) AS landed_at FROM tickets)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'customer_profiles', column_name, CAST(null_count AS BIGINT) FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE signup_date IS NULL) AS signup_date,
                  count(*) FILTER (WHERE signup_month IS NULL) AS signup_month, count(*) FILTER (WHERE age IS NULL) AS age FROM customer_profiles)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
