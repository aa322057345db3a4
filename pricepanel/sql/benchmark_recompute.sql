SELECT m.item_id, s.country || ':' || s.shop_type AS store_group, count(*) AS records,
  avg(m.fact_price) AS mean_price, min(m.fact_price) AS min_price, max(m.fact_price) AS max_price
FROM {{measures}} m JOIN shops s ON m.shop_id = s.shop_id
WHERE m.grain = 'W' AND m.period_id IN (SELECT period_id FROM {{weekly_periods}} p) AND m.fact_price IS NOT NULL
GROUP BY 1, 2
