SELECT item_key, store_group, mean_price,
  CASE WHEN NOT regexp_full_match(item_key, '[0-9]+') THEN 'not_numeric' ELSE 'zero_padded' END AS issue
FROM price_benchmarks
WHERE key_type = '_NAN_' AND (NOT regexp_full_match(item_key, '[0-9]+') OR (length(item_key) > 1 AND item_key LIKE '0%'))
