SELECT m.grain, m.period_id, m.shop_id, m.item_id, m.code_ref, s.country || ':' || s.shop_type AS store_group,
  m.fact_price, b.mean_price, b.min_mean_price, b.max_mean_price
FROM {{measures}} m JOIN shops s ON m.shop_id = s.shop_id
LEFT JOIN {{benchmark_ranges}} b ON b.item_id = m.item_id AND b.store_group IS NOT DISTINCT FROM (s.country || ':' || s.shop_type)
