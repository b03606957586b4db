WITH f AS (SELECT * FROM item_week_facts),
c AS (SELECT
  count(*) AS total,
  count(*) FILTER (WHERE dept IS NULL) AS missing_dept,
  count(*) FILTER (WHERE sku IS NULL) AS missing_sku,
  count(*) FILTER (WHERE item IS NULL) AS missing_item,
  count(*) FILTER (WHERE dept IS NULL OR sku IS NULL OR item IS NULL) AS dropped,
  count(*) FILTER (WHERE week_end IS NULL) AS missing_week_end,
  count(*) FILTER (WHERE week_start IS NOT NULL AND week_end IS NOT NULL AND week_start <> week_end - 6) AS week_start_mismatch,
  count(*) FILTER (WHERE isnan(dtc_netsales) OR isnan(dtc_netsales_ly) OR isnan(dtc_gross_demand)) AS nan_measure
  FROM f),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM f))
SELECT k AS "check", CAST(v AS BIGINT) AS n_rows FROM (
  SELECT 'total' AS k, total AS v FROM c UNION ALL SELECT 'missing_dept', missing_dept FROM c
  UNION ALL SELECT 'missing_sku', missing_sku FROM c UNION ALL SELECT 'missing_item', missing_item FROM c
  UNION ALL SELECT 'dropped', dropped FROM c UNION ALL SELECT 'missing_week_end', missing_week_end FROM c
  UNION ALL SELECT 'week_start_mismatch', week_start_mismatch FROM c UNION ALL SELECT 'nan_measure', nan_measure FROM c
  UNION ALL SELECT 'repeat', c.total - d.n FROM c, d)
