SELECT sku, week_end,
       CASE WHEN dtc_netsales_ly IS NULL OR isnan(dtc_netsales_ly) OR dtc_netsales_ly = 0 THEN NULL ELSE dtc_netsales_ly END AS ly
FROM item_week_facts
