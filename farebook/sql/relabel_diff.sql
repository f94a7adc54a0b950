WITH old_rows AS (
  WITH tickets AS (SELECT * FROM main.tickets WHERE landed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
  SELECT * FROM {{purchases}} p),
new_rows AS (SELECT * FROM {{purchases}} p)
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id, coalesce(o.booking_ref, n.booking_ref) AS booking_ref,
       coalesce(o.purchase_date, n.purchase_date) AS purchase_date, coalesce(o.destination, n.destination) AS destination,
       coalesce(o.purchase_month, n.purchase_month) AS purchase_month, coalesce(o.purchase_type, n.purchase_type) AS purchase_type,
       o.purchase_class AS old_class, n.purchase_class AS new_class,
       CASE WHEN o.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed'
            WHEN o.purchase_class IS DISTINCT FROM n.purchase_class THEN 'relabelled'
            ELSE 'recounted' END AS change
FROM (SELECT *, true AS here FROM old_rows) o
FULL JOIN (SELECT *, true AS here FROM new_rows) n
  ON o.customer_id IS NOT DISTINCT FROM n.customer_id AND o.booking_ref IS NOT DISTINCT FROM n.booking_ref
 AND o.purchase_date IS NOT DISTINCT FROM n.purchase_date AND o.destination IS NOT DISTINCT FROM n.destination
 AND o.purchase_month IS NOT DISTINCT FROM n.purchase_month AND o.purchase_type IS NOT DISTINCT FROM n.purchase_type
WHERE o.here IS NULL OR n.here IS NULL
   OR o.purchase_class IS DISTINCT FROM n.purchase_class
   OR o.approved_tickets IS DISTINCT FROM n.approved_tickets
   OR o.canceled_tickets IS DISTINCT FROM n.canceled_tickets
