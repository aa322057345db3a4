SELECT m.period_id, m.shop_id, m.item_id, m.code_ref, m.record_type, m.fact_sales, m.value,
  coalesce(p.sample_weight, CAST(s.shop_weight AS DOUBLE)) AS weight,
  round_even(m.fact_sales * coalesce(p.sample_weight, CAST(s.shop_weight AS DOUBLE)) * 100, 0) / 100 AS expanded_sales,
  round_even(m.value * coalesce(p.sample_weight, CAST(s.shop_weight AS DOUBLE)) * 100, 0) / 100 AS expanded_value
FROM {{measures}} m JOIN shops s ON m.shop_id = s.shop_id
LEFT JOIN {{sample_profile_w}} p ON m.period_id = p.period_id AND m.shop_id = p.shop_id
WHERE m.grain = 'W'
