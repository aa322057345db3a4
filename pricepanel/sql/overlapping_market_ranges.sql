WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY market_id, projection_id, grain
    ORDER BY valid_from, valid_to, market_label NULLS FIRST) AS k
  FROM markets WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL
)
SELECT a.market_id, a.projection_id, a.grain, a.valid_from AS valid_from_a, a.valid_to AS valid_to_a,
  b.valid_from AS valid_from_b, b.valid_to AS valid_to_b
FROM r a JOIN r b ON a.market_id = b.market_id AND a.projection_id = b.projection_id AND a.grain = b.grain
  AND a.k < b.k AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
