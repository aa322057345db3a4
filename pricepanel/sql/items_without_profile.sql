SELECT item_id,
  CASE WHEN module_id IS NULL OR supergroup_id IS NULL THEN 'no_category' ELSE 'no_attribute' END AS reason
FROM products p
WHERE module_id IS NULL OR supergroup_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM item_attributes a WHERE a.item_id = p.item_id AND a.attribute_id IN (1015, 1016, 1043, 1318, 1332))
