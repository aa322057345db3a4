WITH seq AS (
  SELECT period_id, lag(period_id) OVER (ORDER BY period_id) AS prev_period_id FROM calendar WHERE grain = 'W'
),
g AS (
  SELECT shop_id, item_id, code_ref, period_id, avg(fact_price) AS price
  FROM {{measures}} m
  WHERE grain = 'W' AND fact_price IS NOT NULL AND period_id IN (SELECT period_id FROM seq)
  GROUP BY shop_id, item_id, code_ref, period_id
)
SELECT a.shop_id, a.item_id, a.code_ref, a.period_id, s.prev_period_id, a.price, b.price AS prev_price,
  CASE WHEN b.price <> 0 THEN a.price / b.price - 1 END AS change
FROM g a JOIN seq s ON a.period_id = s.period_id
JOIN g b ON b.shop_id = a.shop_id AND b.item_id = a.item_id AND b.code_ref = a.code_ref AND b.period_id = s.prev_period_id
