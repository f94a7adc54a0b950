SELECT 'tickets' AS source, sale_id AS record_id, 'destination' AS filled_column
FROM tickets WHERE coalesce(destination, 'Não Informado') = 'Não Informado'
UNION ALL
SELECT 'customer_profiles', customer_id, 'age'
FROM customer_profiles WHERE coalesce(CAST(age AS VARCHAR), 'Não Informado') = 'Não Informado'
