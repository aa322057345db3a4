WITH sel AS (SELECT DISTINCT item_id FROM {{tag_mapping}} t),
prof AS (
  SELECT p.item_id FROM products p
  WHERE p.module_id IS NOT NULL AND p.supergroup_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM item_attributes a WHERE a.item_id = p.item_id AND a.attribute_id IN (1015, 1016, 1043, 1318, 1332))
),
r AS (
  SELECT m.*, s.country || ':' || s.shop_type AS store_group, s.shop_weight
  FROM {{measures}} m JOIN shops s ON m.shop_id = s.shop_id
  LEFT JOIN descriptions d ON m.signature = d.signature AND m.code_ref = d.code_ref
  LEFT JOIN description_suffixes x ON m.signature = x.signature AND m.code_group = x.code_group
    AND m.code_ref = x.code_ref AND m.period_id BETWEEN x.valid_from AND x.valid_to
  WHERE m.grain = 'W' AND m.period_id IN (SELECT period_id FROM {{weekly_periods}} p)
    AND m.item_id IN (SELECT item_id FROM sel) AND m.item_id IN (SELECT item_id FROM prof)
    AND s.channel IN ('GROC', 'LCON', 'TOBA')
)
SELECT r.period_id, r.shop_id, r.item_id, r.code_ref, r.record_type, r.store_group, r.fact_price,
  b.mean_price, b.min_mean_price, b.max_mean_price,
  round_even(r.fact_sales * coalesce(p.sample_weight, CAST(r.shop_weight AS DOUBLE)) * 100, 0) / 100 AS expanded_sales
FROM r
LEFT JOIN {{benchmark_ranges}} b ON b.item_id = r.item_id AND b.store_group IS NOT DISTINCT FROM r.store_group
LEFT JOIN {{sample_profile_w}} p ON r.period_id = p.period_id AND r.shop_id = p.shop_id
