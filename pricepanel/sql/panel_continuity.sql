WITH seq AS (SELECT grain, period_id, row_number() OVER (PARTITION BY grain ORDER BY period_id) AS n FROM calendar),
active AS (
  SELECT DISTINCT o.grain, o.shop_id, s.period_id, s.n
  FROM observations o JOIN seq s ON o.grain = s.grain AND o.period_id = s.period_id
),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY grain, shop_id ORDER BY n) AS r FROM active)
SELECT grain, shop_id, min(period_id) AS first_period, max(period_id) AS last_period, count(*) AS periods
FROM runs GROUP BY grain, shop_id, r
