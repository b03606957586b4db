WITH d AS (SELECT path, modified_at, sha256(body) AS digest FROM landed_files),
o AS (SELECT digest, arg_min(path, (modified_at, path)) AS original_path, min(modified_at) AS original_modified_at FROM d GROUP BY digest)
SELECT d.path, d.modified_at, o.original_path, o.original_modified_at
FROM d JOIN o USING (digest) WHERE d.path <> o.original_path
