WITH brands AS (
  SELECT item_id, max(nullif(regexp_replace(lower(value_text), '^\s+|\s+$', '', 'g'), '')) AS brand
  FROM item_attributes WHERE attribute_id = 1318 GROUP BY item_id
),
places AS (
  SELECT DISTINCT sm.period_id, sm.shop_id, sm.market_id
  FROM shop_markets sm JOIN markets m
    ON sm.market_id = m.market_id AND sm.projection_id = m.projection_id AND sm.grain = m.grain
   AND sm.period_id BETWEEN m.valid_from AND m.valid_to
  WHERE sm.grain = 'W'
),
g AS (
  SELECT e.period_id, l.market_id, p.module_id, b.brand, count(DISTINCT e.item_id) AS items, sum(CAST(e.expanded_value AS DECIMAL(28,2))) AS value
  FROM {{expanded}} e JOIN products p ON e.item_id = p.item_id LEFT JOIN brands b ON b.item_id = e.item_id
  JOIN places l ON l.period_id = e.period_id AND l.shop_id = e.shop_id
  GROUP BY ALL
)
SELECT period_id, market_id, module_id, brand, items, CAST(value AS DOUBLE) AS expanded_value, CAST(sum(value) OVER w AS DOUBLE) AS module_value,
  CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER w AS DOUBLE), 0) AS share
FROM g WINDOW w AS (PARTITION BY period_id, market_id, module_id)
