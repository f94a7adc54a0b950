WITH w AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(12288) AS space)
SELECT DISTINCT sale_id, customer_id, nullif(upper(trim(booking_ref, space)), '') AS booking_ref, purchase_date,
       CASE WHEN regexp_full_match(purchase_month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN purchase_month[6:7] || '/' || purchase_month[1:4]
            ELSE purchase_month END AS purchase_month,
       main_destination AS destination, nullif(upper(trim(purchase_type, space)), '') AS purchase_type,
       nullif(upper(trim(sale_status, space)), '') AS sale_status, landed_at
FROM (SELECT * REPLACE (coalesce(destination, 'Não Informado') AS destination) FROM tickets) t JOIN {{build_destination_dim}} d USING (destination), w
