WITH e AS (
  SELECT snapshot_id, store_id, i AS position, entries[i].Product AS Product, entries[i].Sales AS Sales
  FROM sales_snapshots, range(1, coalesce(len(entries), 0) + 1) t(i)
)
SELECT snapshot_id, Product, Sales,
  CASE WHEN Sales >= 500 THEN 'top performer' ELSE 'low performer' END AS performer_flag,
  CASE WHEN Sales > 1000 THEN 'High' WHEN Sales > 500 THEN 'Medium' ELSE 'Low' END AS revenue_class,
  CASE WHEN Sales > 100 THEN 'Strong Week' ELSE 'Average Week' END AS week_strength,
  CASE WHEN Sales >= 120 THEN 'Strong' ELSE 'Needs review' END AS review_flag,
  CASE WHEN Sales > 75 THEN 'Warm' ELSE 'Cooler' END AS temperature,
  CASE WHEN Sales > 0 THEN 'Positive' WHEN Sales = 0 THEN 'Zero' WHEN Sales < 0 THEN 'Negative' END AS profit_sign,
  CASE WHEN Sales >= 70 THEN 'Pass' WHEN Sales < 70 THEN 'Faill' END AS pass_mark
FROM e
