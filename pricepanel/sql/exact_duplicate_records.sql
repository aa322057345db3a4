SELECT grain, period_id, shop_id, item_id, record_type, signature, code_group, code_ref, code_group_match,
  code_suffix, conv_factor, modified_flag, slot1, slot2, slot3, slot4, slot5, received_at, count(*) AS copies
FROM observations GROUP BY ALL HAVING count(*) >= 2
