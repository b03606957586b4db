WITH clean AS (
  SELECT * REPLACE (CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS dtc_netsales,
                    CASE WHEN isnan(dtc_gross_demand) THEN NULL ELSE dtc_gross_demand END AS dtc_gross_demand)
  FROM item_week_facts WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
),
dated AS (
  SELECT *, (SELECT max(week_end) FROM clean) - week_end AS age FROM clean
  WHERE class_name IS NOT NULL AND subclass_name IS NOT NULL AND week_end IS NOT NULL
),
skus AS (
  SELECT dept, class_name, subclass_name, sku, count(*) FILTER (age < 364) AS rows_now, count(*) FILTER (age >= 364) AS rows_before,
         coalesce(sum(dtc_gross_demand) FILTER (age < 364), 0) AS d1, coalesce(sum(dtc_gross_demand) FILTER (age >= 364), 0) AS d0,
         coalesce(sum(dtc_gross_demand_units) FILTER (age < 364), 0)::DOUBLE AS u1,
         coalesce(sum(dtc_gross_demand_units) FILTER (age >= 364), 0)::DOUBLE AS u0
  FROM dated WHERE age < 728 GROUP BY ALL
),
effects AS (
  SELECT *, CASE WHEN u0 = 0 OR u1 = 0 THEN d1 - d0 ELSE (u1 / u0 - 1) * d0 END AS by_units, rows_now > 0 AND rows_before > 0 AS kept FROM skus
)
SELECT dept, class_name, subclass_name, round(sum(d0), 6) AS demand_before, round(sum(d1), 6) AS demand_now,
       round(coalesce(sum(d1) FILTER (rows_before = 0), 0), 6) AS new_items,
       round(coalesce(-sum(d0) FILTER (rows_now = 0), 0), 6) AS dropped_items,
       round(coalesce(sum(by_units) FILTER (kept), 0), 6) AS units_effect,
       round(coalesce(sum(d1 - d0 - by_units) FILTER (kept), 0), 6) AS price_effect
FROM effects GROUP BY dept, class_name, subclass_name
