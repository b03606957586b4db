WITH files AS (
  SELECT path, regexp_replace(body, '^' || chr(65279), '') AS body
  FROM landed_files WHERE suffix(path, '.csv')
),
recs AS (
  SELECT path, regexp_extract_all(body, '(?:[^"\r\n]+|"[^"]*(?:""[^"]*)*"?)+') AS r FROM files
),
fielded AS (
  SELECT path, i AS record_no,
         list_transform(regexp_extract_all(',' || r[i], ',("(?:[^"]|"")*"?|[^,]*)', 1),
                        lambda f: CASE WHEN starts_with(f, '"')
                                  THEN replace(regexp_replace(regexp_replace(f, '^"', ''), '"$', ''), '""', '"')
                                  ELSE f END) AS fields,
         list_transform(regexp_extract_all(',' || r[1], ',("(?:[^"]|"")*"?|[^,]*)', 1),
                        lambda f: CASE WHEN starts_with(f, '"')
                                  THEN replace(regexp_replace(regexp_replace(f, '^"', ''), '"$', ''), '""', '"')
                                  ELSE f END) AS header
  FROM recs, range(1, len(r) + 1) t(i)
)
SELECT path, CAST(record_no - 1 AS BIGINT) AS line_no, fields[list_position(header, 'product')] AS product,
       fields[list_position(header, 'price')] AS price
FROM fielded WHERE record_no > 1
