WITH clean AS (
  SELECT sku, item, week_end, CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS net
  FROM item_week_facts WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
),
sums AS (
  SELECT sku, min(item) AS item,
         coalesce(sum(net) FILTER (week_end BETWEEN DATE '2025-10-25' AND DATE '2025-11-22'), 0) AS net_before,
         coalesce(sum(net) FILTER (week_end BETWEEN DATE '2025-11-29' AND DATE '2025-12-27'), 0) AS net_now
  FROM clean WHERE week_end BETWEEN DATE '2025-10-25' AND DATE '2025-12-27' GROUP BY sku
),
changes AS (SELECT *, round(net_now - net_before, 3) AS change FROM sums),
ranked AS (
  SELECT 'up' AS direction, row_number() OVER (ORDER BY change DESC, sku) AS rank, * FROM changes WHERE change > 0
  UNION ALL
  SELECT 'down', row_number() OVER (ORDER BY change, sku), * FROM changes WHERE change < 0
)
SELECT direction, CAST(rank AS INTEGER) AS rank, sku, item, net_before, net_now, change FROM ranked WHERE rank <= 10
