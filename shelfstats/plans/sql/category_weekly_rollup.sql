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
pw AS (SELECT max(week_end) AS p FROM clean, lw WHERE week_end < lw.l),
s AS (SELECT week_end, dept, class_name, subclass_name, coalesce(sum(net), 0) AS dtc_netsales, coalesce(sum(ly), 0) AS dtc_netsales_ly
      FROM clean WHERE week_end IS NOT NULL AND dept IS NOT NULL AND class_name IS NOT NULL AND subclass_name IS NOT NULL
      GROUP BY ALL),
y AS (SELECT *, sum(dtc_netsales) OVER w AS ytd_netsales, sum(dtc_netsales_ly) OVER w AS ytd_netsales_ly FROM s
      WINDOW w AS (PARTITION BY dept, class_name, subclass_name, year(week_end) ORDER BY week_end
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT week_end, dept, class_name, subclass_name, dtc_netsales, dtc_netsales_ly, ytd_netsales, ytd_netsales_ly,
       (ytd_netsales - ytd_netsales_ly) / nullif(ytd_netsales_ly, 0) * 100 AS ytd_yoy_pct
FROM y
