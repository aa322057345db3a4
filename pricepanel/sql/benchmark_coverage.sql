SELECT m.period_id, s.country || ':' || s.shop_type AS store_group, count(*) AS records,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM {{benchmark_ranges}} b WHERE b.item_id = m.item_id
    AND b.store_group IS NOT DISTINCT FROM (s.country || ':' || s.shop_type))) AS matched_records,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM {{benchmark_ranges}} b WHERE b.item_id = m.item_id
    AND b.store_group IS NOT DISTINCT FROM (s.country || ':' || s.shop_type))) / count(*) AS share
FROM {{measures}} m JOIN shops s ON m.shop_id = s.shop_id
WHERE m.grain = 'W'
GROUP BY 1, 2
