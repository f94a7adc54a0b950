WITH s AS (SELECT destination, count(*) AS ticket_rows FROM {{_filled_tickets}} t GROUP BY 1),
k AS (SELECT *, trim(lower(nfc_normalize(destination)), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(12288)) AS name FROM s)
SELECT destination, first_value(destination) OVER (PARTITION BY name ORDER BY ticket_rows DESC, destination) AS main_destination, ticket_rows
FROM k
