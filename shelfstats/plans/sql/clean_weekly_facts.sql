SELECT dept, class_name, subclass_name, sku, item, week_start, week_end,
       dtc_netsales, dtc_netsales_ly, dtc_gross_demand, dtc_gross_demand_units
FROM item_week_facts
WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
