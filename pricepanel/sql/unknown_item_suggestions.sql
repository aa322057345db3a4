WITH c AS (SELECT item_id, signature, code_ref, count(*) AS records FROM observations GROUP BY ALL),
v AS (
  SELECT signature, code_ref, item_id, records, row_number() OVER (PARTITION BY signature, code_ref ORDER BY records DESC, item_id) AS place
  FROM c WHERE item_id IN (SELECT item_id FROM products)
)
SELECT c.item_id, c.signature, c.code_ref, c.records, v.item_id AS suggested_item_id, coalesce(v.records, 0) AS suggested_records
FROM c LEFT JOIN v ON c.signature = v.signature AND c.code_ref = v.code_ref AND v.place = 1
WHERE c.item_id NOT IN (SELECT item_id FROM products)
