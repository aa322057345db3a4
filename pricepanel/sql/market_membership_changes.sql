WITH seq AS (
  SELECT grain, period_id, lag(period_id) OVER (PARTITION BY grain ORDER BY period_id) AS prev_period_id FROM calendar
),
sets AS (
  SELECT grain, shop_id, period_id, list_sort(list(DISTINCT market_id)) AS markets
  FROM shop_markets GROUP BY grain, shop_id, period_id
)
SELECT a.grain, a.shop_id, a.period_id, s.prev_period_id, b.markets AS markets_prev, a.markets AS markets_now
FROM sets a JOIN seq s ON a.grain = s.grain AND a.period_id = s.period_id
JOIN sets b ON b.grain = a.grain AND b.shop_id = a.shop_id AND b.period_id = s.prev_period_id
WHERE a.markets <> b.markets
