SELECT m.period_id, sh.channel, sh.retailer, sh.shop_type, sh.country, sh.area, sh.shop_status,
  CAST(sh.shop_weight AS DOUBLE) AS shop_weight, m.shop_id, m.record_type, m.signature,
  nullif(s.description_suffix, '') AS description_suffix, m.code_group, m.code_ref,
  nullif(d.description, '') AS description, m.item_id, m.code_group_match, m.code_suffix,
  CAST(m.conv_factor AS DOUBLE) AS conv_factor, m.modified_flag,
  m.raw_price, m.fact_price, m.regular_price, m.sales, m.fact_sales, m.value, m.stock, m.purchase
FROM {{measures}} m
JOIN shops sh ON m.shop_id = sh.shop_id
LEFT JOIN descriptions d ON m.signature = d.signature AND m.code_ref = d.code_ref
LEFT JOIN description_suffixes s ON m.signature = s.signature AND m.code_group = s.code_group
  AND m.code_ref = s.code_ref AND m.period_id BETWEEN s.valid_from AND s.valid_to
WHERE m.grain = 'W' AND m.period_id IN (SELECT period_id FROM {{weekly_periods}} p)
  AND m.item_id IN (SELECT item_id FROM {{tag_mapping}} t)
  AND sh.channel IN ('GROC', 'LCON', 'TOBA')
