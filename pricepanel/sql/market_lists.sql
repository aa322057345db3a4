SELECT sm.grain, sm.period_id, sm.shop_id,
  string_agg(sm.market_id || ': ' || coalesce(m.market_label, ''), ', ' ORDER BY sm.market_id, sm.market_id || ': ' || coalesce(m.market_label, '')) AS markets,
  count(*) AS entries
FROM shop_markets sm JOIN markets m
  ON sm.market_id = m.market_id AND sm.projection_id = m.projection_id AND sm.grain = m.grain
 AND sm.period_id BETWEEN m.valid_from AND m.valid_to
GROUP BY sm.grain, sm.period_id, sm.shop_id
