WITH e AS (
  SELECT snapshot_id, store_id, i AS position, entries[i].Product AS Product, entries[i].Sales AS Sales
  FROM sales_snapshots, range(1, coalesce(len(entries), 0) + 1) t(i)
)
SELECT CAST(coalesce(sum(Sales), 0) AS BIGINT) AS total_sales, avg(Sales) AS average_sales FROM e
