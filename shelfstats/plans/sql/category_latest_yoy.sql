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
pw AS (SELECT max(week_end) AS p FROM clean, lw WHERE week_end < lw.l), s AS (SELECT dept, class_name, subclass_name, coalesce(sum(net), 0) AS dtc_netsales, coalesce(sum(ly), 0) AS dtc_netsales_ly,
       coalesce(sum(demand), 0) AS dtc_demand, CAST(count(DISTINCT sku) AS BIGINT) AS sku_count
FROM clean, lw WHERE week_end = lw.l AND dept IS NOT NULL AND class_name IS NOT NULL AND subclass_name IS NOT NULL GROUP BY dept, class_name, subclass_name)
SELECT *, (dtc_netsales - dtc_netsales_ly) / nullif(dtc_netsales_ly, 0) * 100 AS sales_yoy_pct FROM s
