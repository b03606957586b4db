WITH clean AS (
  SELECT sku, item, week_end, CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS net
  FROM item_week_facts WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
),
totals AS (SELECT sku, round(coalesce(sum(net), 0), 3) AS dtc_netsales FROM clean GROUP BY sku),
ranked AS (
  SELECT sku, dtc_netsales, row_number() OVER (ORDER BY dtc_netsales DESC, sku) AS rank,
         CASE WHEN dtc_netsales > 0 THEN
           100 * coalesce(sum(greatest(dtc_netsales, 0)) OVER (ORDER BY dtc_netsales DESC, sku ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             / sum(greatest(dtc_netsales, 0)) OVER ()
         END AS share_before_pct
  FROM totals
)
SELECT *, CASE WHEN share_before_pct < 80 THEN 'A' WHEN share_before_pct < 95 THEN 'B' ELSE 'C' END AS abc_class FROM ranked
