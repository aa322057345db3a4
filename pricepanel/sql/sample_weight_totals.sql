SELECT grain, period_id, sample_id, count(DISTINCT shop_id) AS shops, count(*) AS rows,
  CAST(sum(sample_weight) AS DOUBLE) AS total_weight, count(*) FILTER (WHERE sample_weight IS NULL) AS null_weights
FROM shop_samples GROUP BY grain, period_id, sample_id
