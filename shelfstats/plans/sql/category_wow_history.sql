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
weeks AS (SELECT week_end, lag(week_end) OVER (ORDER BY week_end) AS prev FROM (SELECT DISTINCT week_end FROM clean WHERE week_end IS NOT NULL)),
s AS (SELECT week_end, dept, class_name, subclass_name, coalesce(sum(net), 0) AS dtc_netsales, coalesce(sum(ly), 0) AS dtc_netsales_ly
      FROM clean WHERE week_end IS NOT NULL AND dept IS NOT NULL AND class_name IS NOT NULL AND subclass_name IS NOT NULL GROUP BY week_end, dept, class_name, subclass_name)
SELECT s.week_end, s.dept, s.class_name, s.subclass_name, s.dtc_netsales, s.dtc_netsales_ly,
       (s.dtc_netsales - s.dtc_netsales_ly) / nullif(s.dtc_netsales_ly, 0) * 100 AS sales_yoy_pct, q.dtc_netsales AS dtc_netsales_pw,
       (s.dtc_netsales - q.dtc_netsales) / nullif(q.dtc_netsales, 0) * 100 AS wow_pct
FROM s JOIN weeks w ON s.week_end = w.week_end
LEFT JOIN s q ON q.week_end = w.prev AND q.dept = s.dept AND q.class_name = s.class_name AND q.subclass_name = s.subclass_name
