WITH f AS (
  SELECT file_path, line_number, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS text
  FROM landed_lines WHERE contains(file_path, '/compras/') OR contains(file_path, '/clientes/')),
s AS (
  SELECT *, list_transform(regexp_extract_all(text || ',', '((?:"[^"]*"|[^,"])*),', 1),
                           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM f),
v AS (
  SELECT d.*, h.fields AS header,
         list_transform(['VendaId', 'ClienteId'], lambda c: nullif(d.fields[list_position(h.fields, c)], '')) AS ids,
         nullif(d.fields[list_position(h.fields, CASE WHEN contains(d.file_path, '/compras/') THEN 'DataCompra' ELSE 'DataCadastro' END)], '') AS day,
         nullif(d.fields[list_position(h.fields, 'Idade')], '') AS age
  FROM s d JOIN s h ON d.file_path = h.file_path AND h.line_number = 1
  WHERE d.line_number > 1 AND d.text <> ''),
r AS (
  SELECT file_path, line_number, line,
         CASE WHEN (length(text) - length(replace(text, '"', ''))) % 2 = 1 THEN 'unclosed quote'
              WHEN len(fields) <> len(header) THEN 'field count'
              WHEN len(list_filter(ids, lambda x: x IS NOT NULL AND (NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL))) > 0 THEN 'bad id'
              WHEN NOT regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR (day IS NOT NULL AND TRY_STRPTIME(day, '%Y-%m-%d') IS NULL) THEN 'bad date'
              WHEN NOT regexp_full_match(age, '-?[0-9]+') OR (age IS NOT NULL AND TRY_CAST(age AS INTEGER) IS NULL) THEN 'bad age' END AS reason
  FROM v)
SELECT * FROM r WHERE reason IS NOT NULL
