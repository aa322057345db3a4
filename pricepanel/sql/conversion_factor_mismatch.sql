SELECT o.grain, o.period_id, o.shop_id, o.item_id, o.code_ref, CAST(o.conv_factor AS DOUBLE) AS conv_factor, f.factors
FROM observations o LEFT JOIN {{factor_text}} f ON o.item_id = f.item_id
WHERE o.record_type = 'VOLUMETRIC' AND o.conv_factor IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM (SELECT item_id, unnest(codes) AS code FROM products) r
    WHERE r.item_id = o.item_id AND r.code.code_key <= 0 AND r.code.conv_factor = o.conv_factor)
