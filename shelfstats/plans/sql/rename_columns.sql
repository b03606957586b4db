SELECT dept, class_name, subclass_name, sku, item, week_start, week_end,
       dtc_netsales AS net_sales, dtc_netsales_ly AS net_sales_ly, dtc_gross_demand AS gross_demand,
       dtc_gross_demand_units AS gross_demand_units, metrics
FROM item_week_facts
