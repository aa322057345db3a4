SELECT item_id, attribute_id, list_sort(list(DISTINCT value_text)) AS "values", max(value_text) AS chosen
FROM item_attributes WHERE attribute_id IN (1015, 1016, 1043, 1318, 1332)
GROUP BY item_id, attribute_id HAVING count(DISTINCT value_text) >= 2
