WITH g AS (
  SELECT grain, period_id, shop_id, item_id, code_ref, sum(slot1) AS stock, sum(slot2) AS purchase, sum(slot4) AS sales
  FROM {{current_records}} c WHERE record_type = 'AUDIT_DTYPE' GROUP BY ALL
),
periods AS (SELECT grain, period_id, lag(period_id) OVER (PARTITION BY grain ORDER BY period_id) AS prev_period_id FROM calendar)
SELECT g.grain, g.period_id, p.prev_period_id, g.shop_id, g.item_id, g.code_ref,
  CAST(o.stock AS DOUBLE) AS opening_stock, CAST(g.purchase AS DOUBLE) AS purchase, CAST(g.sales AS DOUBLE) AS sales, CAST(g.stock AS DOUBLE) AS stock,
  CAST(o.stock + g.purchase - g.sales AS DOUBLE) AS expected_stock, CAST(g.stock - (o.stock + g.purchase - g.sales) AS DOUBLE) AS difference
FROM g JOIN periods p ON p.grain = g.grain AND p.period_id = g.period_id
JOIN g o ON o.grain = g.grain AND o.period_id = p.prev_period_id AND o.shop_id = g.shop_id AND o.item_id = g.item_id AND o.code_ref = g.code_ref
