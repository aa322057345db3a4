WITH candidates AS (
  SELECT item_id, CAST(1 AS DECIMAL(10,4)) AS factor FROM observations
  UNION
  SELECT item_id, c.conv_factor FROM (SELECT item_id, unnest(codes) AS c FROM products) x WHERE c.code_key <= 0 AND c.conv_factor > 0
),
outside AS (
  SELECT row_number() OVER () AS id, m.*, s.country || ':' || s.shop_type AS store_group, b.mean_price, b.min_mean_price, b.max_mean_price
  FROM {{measures}} m JOIN shops s ON m.shop_id = s.shop_id
  JOIN {{benchmark_ranges}} b ON b.item_id = m.item_id AND b.store_group IS NOT DISTINCT FROM (s.country || ':' || s.shop_type)
  WHERE m.record_type = 'VOLUMETRIC' AND (m.fact_price < b.min_mean_price OR m.fact_price > b.max_mean_price)
),
tried AS (
  SELECT o.*, c.factor,
    sign(n4) * sign(u4) * ((2000000 * abs(n4) + abs(u4) * CAST(c.factor * 10000 AS HUGEINT)) // nullif(2 * abs(u4) * CAST(c.factor * 10000 AS HUGEINT), 0)) / 100.0 AS price
  FROM outside o JOIN candidates c ON c.item_id = o.item_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(100 * abs(price - mean_price)), factor) AS place
  FROM tried WHERE price BETWEEN min_mean_price AND max_mean_price
)
SELECT grain, period_id, shop_id, item_id, code_ref, store_group, CAST(conv_factor AS DOUBLE) AS conv_factor, fact_price, mean_price, min_mean_price, max_mean_price,
  CAST(factor AS DOUBLE) AS suggested_factor, price AS suggested_price
FROM ranked WHERE place = 1
