WITH tags AS (SELECT DISTINCT node_id, tag FROM ({{node_tags}}) n WHERE tag IS NOT NULL),
members AS (SELECT DISTINCT h.hierarchy_id, t.tag, h.item_id FROM hierarchy h JOIN tags t ON CAST(h.node_id AS VARCHAR) = t.node_id),
r AS (
  SELECT row_number() OVER () AS id, m.item_id, m.fact_price, s.country || ':' || s.shop_type AS store_group,
    round_even(m.value * coalesce(p.sample_weight, CAST(s.shop_weight AS DOUBLE)) * 100, 0) / 100 AS expanded_value
  FROM {{measures}} m JOIN shops s ON m.shop_id = s.shop_id
  LEFT JOIN {{sample_profile_w}} p ON m.period_id = p.period_id AND m.shop_id = p.shop_id
  WHERE m.grain = 'W' AND m.period_id IN (SELECT period_id FROM {{weekly_periods}} w)
),
judged AS (
  SELECT r.id, bool_or(r.fact_price IS NOT NULL AND b.min_mean_price IS NOT NULL) AS checked,
    bool_or(r.fact_price < b.min_mean_price OR r.fact_price > b.max_mean_price) AS outside
  FROM r LEFT JOIN {{benchmark_ranges}} b ON b.item_id = r.item_id AND b.store_group IS NOT DISTINCT FROM r.store_group
  GROUP BY r.id
),
per_item AS (
  SELECT item_id, count(*) AS records, count_if(checked) AS checked_records, count_if(outside) AS outside_records,
    sum(CAST(expanded_value AS DECIMAL(28,2))) FILTER (outside) AS outside_value
  FROM r JOIN judged j ON j.id = r.id GROUP BY item_id
)
SELECT hierarchy_id, tag, count(*) AS items, CAST(coalesce(sum(records), 0) AS BIGINT) AS records, CAST(coalesce(sum(checked_records), 0) AS BIGINT) AS checked_records,
  CAST(coalesce(sum(outside_records), 0) AS BIGINT) AS outside_records, CAST(sum(outside_value) AS DOUBLE) AS outside_value
FROM members m LEFT JOIN per_item i ON i.item_id = m.item_id
GROUP BY hierarchy_id, tag
