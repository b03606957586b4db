WITH RECURSIVE clean AS (
  SELECT * REPLACE (CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS dtc_netsales,
                    CASE WHEN isnan(dtc_gross_demand) THEN NULL ELSE dtc_gross_demand END AS dtc_gross_demand)
  FROM item_week_facts WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
),
names AS (
  SELECT DISTINCT sku, dept, class_name, subclass_name, item FROM clean WHERE class_name IS NOT NULL AND subclass_name IS NOT NULL
),
links AS (
  SELECT DISTINCT a.sku AS a, b.sku AS b FROM names a JOIN names b USING (dept, class_name, subclass_name, item) WHERE a.sku <> b.sku
),
reached AS (SELECT DISTINCT sku, sku AS other FROM clean UNION SELECT r.sku, l.b FROM reached r JOIN links l ON l.a = r.other),
products AS (SELECT sku, min(other) AS product_id FROM reached GROUP BY sku),
totals AS (
  SELECT product_id, count(DISTINCT sku) AS n_skus, round(coalesce(sum(dtc_netsales), 0), 3) AS product_netsales
  FROM clean JOIN products USING (sku) GROUP BY product_id
)
SELECT sku, product_id, n_skus, product_netsales FROM products JOIN totals USING (product_id)
