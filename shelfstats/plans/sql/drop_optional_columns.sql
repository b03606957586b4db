SELECT * EXCLUDE (metrics) FROM item_week_facts
