WITH clean AS (
  SELECT sku, item, week_end, CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS net
  FROM item_week_facts WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
),
weeks AS (SELECT sku, week_end, coalesce(sum(net), 0) AS net FROM clean WHERE week_end IS NOT NULL GROUP BY ALL),
calendar AS (SELECT DISTINCT week_end AS week FROM weeks),
pairs AS (
  SELECT a.sku, a.week_end AS week_before, min(b.week_end) AS week_after
  FROM weeks a JOIN weeks b ON a.sku = b.sku AND b.week_end > a.week_end GROUP BY ALL
),
gaps AS (
  SELECT p.*, (SELECT count(*) FROM calendar c WHERE c.week > p.week_before AND c.week < p.week_after) AS weeks_missing FROM pairs p
)
SELECT g.sku, week_before, week_after, weeks_missing, a.net AS net_before, b.net AS net_after
FROM gaps g
JOIN weeks a ON a.sku = g.sku AND a.week_end = week_before
JOIN weeks b ON b.sku = g.sku AND b.week_end = week_after
WHERE weeks_missing > 0
