WITH d AS (
  SELECT DISTINCT grain, period_id, shop_id, item_id, record_type, signature, code_group, code_ref, code_group_match,
    code_suffix, conv_factor, modified_flag, slot1, slot2, slot3, slot4, slot5, received_at
  FROM observations
),
s AS (
  SELECT *,
    max(CASE WHEN modified_flag = 1 THEN 1 ELSE 0 END) OVER w AS corrected,
    max(received_at) OVER w AS latest
  FROM d
  WINDOW w AS (PARTITION BY grain, period_id, shop_id, item_id, record_type, signature, code_group, code_ref,
    code_group_match, code_suffix, conv_factor, slot1, slot3, slot4, slot5)
)
SELECT grain, period_id, shop_id, item_id, record_type, signature, code_group, code_ref, code_group_match,
  code_suffix, conv_factor, modified_flag, slot1, slot2, slot3, slot4, slot5, received_at
FROM s WHERE corrected = 0 OR received_at = latest
