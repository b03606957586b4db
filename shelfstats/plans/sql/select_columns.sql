SELECT week_start, week_end FROM item_week_facts
