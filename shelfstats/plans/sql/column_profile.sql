SELECT * FROM (VALUES
 (1, 'dept', 'string', (SELECT count(dept) FROM item_week_facts)),
 (2, 'class_name', 'string', (SELECT count(class_name) FROM item_week_facts)),
 (3, 'subclass_name', 'string', (SELECT count(subclass_name) FROM item_week_facts)),
 (4, 'sku', 'string', (SELECT count(sku) FROM item_week_facts)),
 (5, 'item', 'string', (SELECT count(item) FROM item_week_facts)),
 (6, 'week_start', 'date', (SELECT count(week_start) FROM item_week_facts)),
 (7, 'week_end', 'date', (SELECT count(week_end) FROM item_week_facts)),
 (8, 'dtc_netsales', 'double', (SELECT count(*) FILTER (WHERE NOT isnan(dtc_netsales)) FROM item_week_facts)),
 (9, 'dtc_netsales_ly', 'double', (SELECT count(*) FILTER (WHERE NOT isnan(dtc_netsales_ly)) FROM item_week_facts)),
 (10, 'dtc_gross_demand', 'double', (SELECT count(*) FILTER (WHERE NOT isnan(dtc_gross_demand)) FROM item_week_facts)),
 (11, 'dtc_gross_demand_units', 'bigint', (SELECT count(dtc_gross_demand_units) FROM item_week_facts)),
 (12, 'metrics', 'string', (SELECT count(metrics) FROM item_week_facts))
) AS t(position, "column", data_type, non_null)
