WITH m AS (
  SELECT c.shop_id, c.item_id, c.code_ref, s.channel, c.slot1 AS sales, CAST(round(c.slot5, 2) AS DECIMAL(18,2)) AS regular,
    CAST(sign(c.slot2) * sign(c.slot1) * ((200 * abs(CAST(c.slot2 * 10000 AS HUGEINT)) + abs(CAST(c.slot1 * 10000 AS HUGEINT))) // nullif(2 * abs(CAST(c.slot1 * 10000 AS HUGEINT)), 0)) / 100.0 AS DECIMAL(18,2)) AS price
  FROM {{current_records}} c JOIN shops s ON s.shop_id = c.shop_id
  WHERE c.grain = 'W' AND c.record_type = 'VOLUMETRIC'
),
r AS (SELECT *, price * 10 <= regular * 9 AS promoted FROM m WHERE price > 0 AND regular > 0 AND sales > 0),
u AS (SELECT shop_id, item_id, code_ref, avg(sales) AS usual FROM r WHERE NOT promoted GROUP BY ALL)
SELECT r.item_id, r.channel, count(*) AS records, count_if(promoted) AS promoted_records,
  avg(1 - CAST(price AS DOUBLE) / CAST(regular AS DOUBLE)) FILTER (promoted) AS mean_discount,
  sum(CAST(sales AS DOUBLE)) FILTER (promoted AND usual IS NOT NULL) / sum(usual) FILTER (promoted AND usual IS NOT NULL) - 1 AS uplift
FROM r LEFT JOIN u ON u.shop_id = r.shop_id AND u.item_id = r.item_id AND u.code_ref = r.code_ref
GROUP BY r.item_id, r.channel
