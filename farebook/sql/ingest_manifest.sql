SELECT file_path,
       CASE WHEN file_path LIKE '%/compras/%' THEN 'sales' WHEN file_path LIKE '%/clientes/%' THEN 'customers' ELSE 'other' END AS file_kind,
       CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE line_number > 1 AND regexp_replace(line, '\r$', '') <> '') AS BIGINT) AS data_rows
FROM landed_lines GROUP BY file_path
