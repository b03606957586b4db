WITH e AS (
  SELECT snapshot_id, store_id, i AS position, entries[i].Product AS Product, entries[i].Sales AS Sales
  FROM sales_snapshots, range(1, coalesce(len(entries), 0) + 1) t(i)
)
SELECT s.snapshot_id, CAST(coalesce(sum(e.Sales), 0) AS BIGINT) AS total_sales, avg(e.Sales) AS average_sales
FROM sales_snapshots s LEFT JOIN e ON e.snapshot_id = s.snapshot_id GROUP BY s.snapshot_id
