WITH clean AS (
  SELECT * REPLACE (CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS dtc_netsales,
                    CASE WHEN isnan(dtc_gross_demand) THEN NULL ELSE dtc_gross_demand END AS dtc_gross_demand)
  FROM item_week_facts WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
),
history AS (SELECT DISTINCT week_end FROM clean WHERE week_end IS NOT NULL ORDER BY week_end DESC LIMIT 26),
began AS (SELECT sku, min(week_end) AS first FROM clean GROUP BY sku HAVING bool_or(week_end IN (SELECT week_end FROM history))),
demand AS (
  SELECT sku, h.week_end, coalesce(sum(dtc_gross_demand_units), 0) AS units
  FROM began b JOIN history h ON h.week_end >= b.first LEFT JOIN clean c USING (sku, week_end) GROUP BY sku, h.week_end
),
stats AS (SELECT sku, count(*) AS n_weeks, avg(units) AS mean_units, coalesce(stddev_samp(units), 0) AS sd_units FROM demand GROUP BY sku)
SELECT *, 4 * mean_units + 1.65 * sqrt(4) * sd_units AS reorder_point FROM stats
