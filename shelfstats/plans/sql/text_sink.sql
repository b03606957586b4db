SELECT item AS value FROM item_week_facts WHERE item IS NOT NULL
