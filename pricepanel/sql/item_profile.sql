SELECT p.supergroup_id, p.supergroup_name, p.module_id, p.module_name, p.item_id, p.item_type, p.item_name,
  a.pnu, a.wtu, a.piece, a.brand, a.packaging
FROM products p JOIN (
  SELECT item_id,
    max(value_text) FILTER (WHERE attribute_id = 1016) AS pnu,
    max(value_text) FILTER (WHERE attribute_id = 1015) AS wtu,
    max(value_text) FILTER (WHERE attribute_id = 1043) AS piece,
    max(value_text) FILTER (WHERE attribute_id = 1318) AS brand,
    max(value_text) FILTER (WHERE attribute_id = 1332) AS packaging
  FROM item_attributes WHERE attribute_id IN (1015, 1016, 1043, 1318, 1332) GROUP BY item_id
) a ON p.item_id = a.item_id
WHERE p.module_id IS NOT NULL AND p.supergroup_id IS NOT NULL
