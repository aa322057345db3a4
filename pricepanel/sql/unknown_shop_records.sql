SELECT o.shop_id, count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received,
  upper(regexp_replace(o.shop_id, '^\s+|\s+$', '', 'g')) IN (SELECT shop_id FROM shops WHERE shop_id IS NOT NULL) AS near_match
FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE s.shop_id = o.shop_id)
GROUP BY o.shop_id
