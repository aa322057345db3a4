WITH e AS (
  SELECT m.period_id, m.item_id,
    round_even(m.value * coalesce(p.sample_weight, CAST(s.shop_weight AS DOUBLE)) * 100, 0) / 100 AS expanded_value
  FROM {{measures}} m JOIN shops s ON m.shop_id = s.shop_id
  LEFT JOIN {{sample_profile_w}} p ON m.period_id = p.period_id AND m.shop_id = p.shop_id
  WHERE m.grain = 'W'
),
per_item AS (
  SELECT e.period_id, pr.module_id, e.item_id, sum(e.expanded_value) AS expanded_value
  FROM e JOIN products pr ON e.item_id = pr.item_id
  GROUP BY 1, 2, 3 HAVING sum(e.expanded_value) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period_id, module_id ORDER BY expanded_value DESC, item_id) AS rank
  FROM per_item
)
SELECT period_id, module_id, CAST(rank AS INTEGER) AS rank, item_id, expanded_value FROM ranked WHERE rank <= 5
