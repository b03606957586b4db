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
),
raw AS (
  SELECT path, record_no - 1 AS line_no,
         fields[list_position(header, 'product')] AS product_raw,
         fields[list_position(header, 'price')] AS price_raw,
         fields[list_position(header, 'quantity')] AS quantity_raw,
         len(fields) = len(header) AS count_ok
  FROM fielded WHERE record_no > 1
),
typed AS (
  SELECT path, line_no, nullif(product_raw, '') AS product, price_raw, quantity_raw, count_ok,
         CASE WHEN price_raw IS NULL OR price_raw = '' OR price_raw IN ('NA','N/A','n/a','null','NULL','NaN','nan','-nan','-NaN','#N/A','#NA','None','<NA>') THEN 1
              WHEN regexp_full_match(price_raw, '-?[0-9]+') AND TRY_CAST(price_raw AS BIGINT) IS NOT NULL THEN 2 ELSE 0 END AS price_state,
         CASE WHEN quantity_raw IS NULL OR quantity_raw = '' OR quantity_raw IN ('NA','N/A','n/a','null','NULL','NaN','nan','-nan','-NaN','#N/A','#NA','None','<NA>') THEN 1
              WHEN regexp_full_match(quantity_raw, '-?[0-9]+') AND TRY_CAST(quantity_raw AS BIGINT) IS NOT NULL THEN 2 ELSE 0 END AS quantity_state
  FROM raw
),
lines AS (
  SELECT path, CAST(line_no AS BIGINT) AS line_no, product,
         CASE WHEN price_state = 2 THEN CAST(price_raw AS BIGINT) END AS price,
         CASE WHEN quantity_state = 2 THEN CAST(quantity_raw AS BIGINT) END AS quantity
  FROM typed WHERE count_ok AND price_state > 0 AND quantity_state > 0
)
SELECT * FROM lines
