WITH n AS (
  SELECT path, string_split(body, chr(10)) AS parts FROM landed_files WHERE suffix(path, '.txt')),
t AS (SELECT path, CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS ls FROM n)
SELECT path, CAST(i AS BIGINT) AS line_no, ls[i] AS line FROM t, range(1, len(ls) + 1) r(i)
