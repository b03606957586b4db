WITH e AS (
  SELECT snapshot_id, store_id, i AS position, entries[i].Product AS Product, entries[i].Sales AS Sales
  FROM sales_snapshots, range(1, coalesce(len(entries), 0) + 1) t(i)
)
SELECT snapshot_id, Product, Product || ': ' || CASE WHEN Sales > 900 THEN 'Top Seller' WHEN Sales > 500 THEN 'Mid Performer' ELSE 'Low Performer' END AS label FROM e
