SELECT DISTINCT item_id FROM {{tag_mapping}} m
