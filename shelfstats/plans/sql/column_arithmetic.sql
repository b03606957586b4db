WITH r AS (
  SELECT sku, week_end,
         CASE WHEN isnan(dtc_netsales) THEN NULL ELSE dtc_netsales END AS net,
         CASE WHEN isnan(dtc_netsales_ly) THEN NULL ELSE dtc_netsales_ly END AS ly,
         CASE WHEN isnan(dtc_gross_demand) THEN NULL ELSE dtc_gross_demand END AS demand
  FROM item_week_facts)
SELECT sku, week_end, net - ly AS delta, net / nullif(ly, 0) AS ratio, net * 100 AS net_x100, demand - net AS demand_gap FROM r
