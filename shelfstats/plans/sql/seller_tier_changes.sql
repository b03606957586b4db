WITH entries AS (
  SELECT store_id, snapshot_id, taken_at, unnest(entries) AS e FROM sales_snapshots
),
tiers AS (
  SELECT store_id, e.Product AS Product, snapshot_id, taken_at, e.Sales AS Sales,
         CASE WHEN e.Sales > 900 THEN 'Top Seller' WHEN e.Sales > 500 THEN 'Mid Performer' ELSE 'Low Performer' END AS tier
  FROM entries
),
pairs AS (
  SELECT *, lag(tier) OVER w AS previous_tier, lag(Sales) OVER w AS previous_sales
  FROM tiers WINDOW w AS (PARTITION BY store_id, Product ORDER BY taken_at, snapshot_id)
)
SELECT store_id, Product, snapshot_id, taken_at, previous_tier, tier, previous_sales, Sales FROM pairs WHERE tier <> previous_tier
