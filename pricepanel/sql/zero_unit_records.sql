SELECT grain, period_id, shop_id, count(*) FILTER (WHERE slot1 = 0) AS zero_units,
  count(*) FILTER (WHERE slot1 IS NULL) AS null_units, count(*) AS records
FROM observations WHERE record_type = 'VOLUMETRIC'
GROUP BY grain, period_id, shop_id
HAVING count(*) FILTER (WHERE slot1 = 0 OR slot1 IS NULL) > 0
