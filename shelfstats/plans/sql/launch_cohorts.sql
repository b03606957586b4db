WITH clean AS (
  SELECT * REPLACE (CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS dtc_netsales,
                    CASE WHEN isnan(dtc_gross_demand) THEN NULL ELSE dtc_gross_demand END AS dtc_gross_demand)
  FROM item_week_facts WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
),
dated AS (SELECT * FROM clean WHERE week_end IS NOT NULL),
bounds AS (SELECT min(week_end) AS first, max(week_end) AS last FROM dated),
launches AS (
  SELECT sku, min(week_end) AS launch, CAST(date_trunc('quarter', min(week_end)) AS DATE) AS cohort
  FROM dated GROUP BY sku HAVING min(week_end) > (SELECT first FROM bounds)
),
items AS (
  SELECT cohort, CAST(age AS INTEGER) AS age, count(*) AS n_items
  FROM launches, bounds, range(53) ages(age) WHERE launch + CAST(7 * age AS INTEGER) <= last GROUP BY cohort, age
),
sales AS (
  SELECT cohort, (week_end - launch) // 7 AS age, count(DISTINCT sku) AS n_selling, coalesce(sum(dtc_netsales), 0) AS net
  FROM dated JOIN launches USING (sku) GROUP BY ALL
)
SELECT cohort, age, n_items, coalesce(n_selling, 0) AS n_selling, coalesce(net, 0) AS dtc_netsales, coalesce(net, 0) / n_items AS per_item
FROM items LEFT JOIN sales USING (cohort, age)
