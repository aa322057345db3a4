SELECT * FROM {{tag_mapping}} m
