SELECT item_id, list_sort(list(tag)) AS tags FROM {{tag_mapping}} m GROUP BY item_id
