WITH clean AS (
  SELECT dept, class_name, subclass_name, sku, item, week_start, week_end,
         CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS net,
         CASE WHEN isnan(dtc_netsales_ly) THEN NULL ELSE dtc_netsales_ly END AS ly,
         CASE WHEN isnan(dtc_gross_demand) THEN NULL ELSE dtc_gross_demand END AS demand,
         dtc_gross_demand_units AS units
  FROM item_week_facts
  WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
),
lw AS (SELECT max(week_end) AS l FROM clean),
pw AS (SELECT max(week_end) AS p FROM clean, lw WHERE week_end < lw.l)
SELECT sku, week_end, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT net) AS BIGINT) AS n_values,
       min(net) AS min_net, max(net) AS max_net
FROM clean WHERE week_end IS NOT NULL GROUP BY sku, week_end HAVING count(DISTINCT net) >= 2
