WITH e AS (SELECT x.*, p.module_id FROM {{expanded}} x JOIN products p ON x.item_id = p.item_id),
shop_weights AS (SELECT period_id, shop_id, CAST(coalesce(max(weight), 0) AS DECIMAL(18,4)) AS weight FROM e GROUP BY ALL),
shop_modules AS (SELECT period_id, shop_id, module_id, coalesce(sum(CAST(expanded_value AS DECIMAL(28,2))), 0) AS value FROM e GROUP BY ALL),
sold AS (SELECT DISTINCT period_id, shop_id, item_id, module_id FROM e WHERE fact_sales > 0)
SELECT s.period_id, s.item_id, count(*) AS shops,
  sum(w.weight) / nullif((SELECT sum(a.weight) FROM shop_weights a WHERE a.period_id = s.period_id), 0) AS numeric_distribution,
  sum(m.value) / nullif((SELECT sum(a.value) FROM shop_modules a WHERE a.period_id = s.period_id AND a.module_id IS NOT DISTINCT FROM s.module_id), 0) AS weighted_distribution
FROM sold s JOIN shop_weights w ON w.period_id = s.period_id AND w.shop_id = s.shop_id
JOIN shop_modules m ON m.period_id = s.period_id AND m.shop_id = s.shop_id AND m.module_id IS NOT DISTINCT FROM s.module_id
GROUP BY s.period_id, s.item_id, s.module_id
