WITH f AS (
  SELECT file_path, line_number,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS text
  FROM landed_lines WHERE contains(file_path, '/clientes/')),
h AS (
  SELECT file_path,
         list_transform(regexp_extract_all(text || ',', '((?:"[^"]*"|[^,"])*),', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS header
  FROM f WHERE line_number = 1),
d AS (
  SELECT f.file_path, f.line_number, h.header,
         length(f.text) - length(replace(f.text, '"', '')) AS quotes,
         list_transform(regexp_extract_all(f.text || ',', '((?:"[^"]*"|[^,"])*),', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM f JOIN h ON f.file_path = h.file_path
  WHERE f.line_number > 1 AND f.text <> ''),
v AS (
  SELECT file_path, line_number, quotes, len(fields) AS n, len(header) AS hn,
         nullif(fields[list_position(header, 'ClienteId')], '') AS customer_id,
         nullif(fields[list_position(header, 'DataCadastro')], '') AS signup_date,
         nullif(fields[list_position(header, 'MesAnoCadastro')], '') AS signup_month,
         nullif(fields[list_position(header, 'Idade')], '') AS age
  FROM d)
SELECT TRY_CAST(customer_id AS BIGINT) AS customer_id, CAST(TRY_STRPTIME(signup_date, '%Y-%m-%d') AS DATE) AS signup_date,
       signup_month, TRY_CAST(age AS INTEGER) AS age, file_path, line_number
FROM v
WHERE quotes % 2 = 0 AND n = hn
  AND (customer_id IS NULL OR (regexp_full_match(customer_id, '-?[0-9]+') AND TRY_CAST(customer_id AS BIGINT) IS NOT NULL))
  AND (age IS NULL OR (regexp_full_match(age, '-?[0-9]+') AND TRY_CAST(age AS INTEGER) IS NOT NULL))
  AND (signup_date IS NULL OR (regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND TRY_STRPTIME(signup_date, '%Y-%m-%d') IS NOT NULL))
