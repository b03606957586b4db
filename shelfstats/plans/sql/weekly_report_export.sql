WITH clean AS (
  SELECT * REPLACE (CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS dtc_netsales,
                    CASE WHEN isnan(dtc_gross_demand) THEN NULL ELSE dtc_gross_demand END AS dtc_gross_demand)
  FROM item_week_facts WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
),
chosen AS (SELECT * FROM clean WHERE week_end BETWEEN DATE '2025-10-04' AND DATE '2025-12-27'),
listed AS (SELECT DISTINCT week_end, report FROM chosen, (VALUES ('categories'), ('top_items')) r(report)),
categories AS (
  SELECT week_end, coalesce(sum(dtc_netsales), 0) AS net FROM chosen
  WHERE class_name IS NOT NULL AND subclass_name IS NOT NULL GROUP BY week_end, dept, class_name, subclass_name
),
items AS (SELECT week_end, sku, item, coalesce(sum(dtc_netsales), 0) AS net FROM chosen GROUP BY week_end, sku, item),
top AS (SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY week_end ORDER BY net DESC, sku, item) <= 10),
written AS (SELECT week_end, 'categories' AS report, net FROM categories UNION ALL SELECT week_end, 'top_items', net FROM top)
SELECT week_end, report, count(net) AS n_rows, round(coalesce(sum(net), 0), 3) AS dtc_netsales
FROM listed LEFT JOIN written USING (week_end, report) GROUP BY week_end, report
