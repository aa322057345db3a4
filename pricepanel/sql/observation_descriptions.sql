SELECT o.grain, o.period_id, o.shop_id, o.item_id, o.signature, o.code_group, o.code_ref, o.received_at,
  nullif(d.description, '') AS description, nullif(s.description_suffix, '') AS description_suffix
FROM observations o
LEFT JOIN descriptions d ON o.signature = d.signature AND o.code_ref = d.code_ref
LEFT JOIN description_suffixes s ON o.signature = s.signature AND o.code_group = s.code_group
  AND o.code_ref = s.code_ref AND o.period_id BETWEEN s.valid_from AND s.valid_to
