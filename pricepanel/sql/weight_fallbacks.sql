WITH active AS (
  SELECT DISTINCT o.period_id, o.shop_id FROM observations o
  WHERE o.grain = 'W' AND o.record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE')
)
SELECT a.period_id, a.shop_id,
  CASE WHEN p.shop_id IS NULL THEN 'no_profile' ELSE 'null_weight' END AS reason,
  CAST(s.shop_weight AS DOUBLE) AS shop_weight
FROM active a JOIN shops s ON a.shop_id = s.shop_id
LEFT JOIN {{sample_profile_w}} p ON a.period_id = p.period_id AND a.shop_id = p.shop_id
WHERE p.shop_id IS NULL OR p.sample_weight IS NULL
