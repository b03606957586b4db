WITH v AS (
  SELECT 'dtc_netsales' AS c, dtc_netsales AS x FROM item_week_facts
  UNION ALL SELECT 'dtc_netsales_ly', dtc_netsales_ly FROM item_week_facts
  UNION ALL SELECT 'dtc_gross_demand', dtc_gross_demand FROM item_week_facts
  UNION ALL SELECT 'dtc_gross_demand_units', CAST(dtc_gross_demand_units AS DOUBLE) FROM item_week_facts
)
SELECT c AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY c
