SELECT item_id, count(*) AS rows, count(DISTINCT shop_id) AS shops
FROM observations o WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.item_id = o.item_id)
GROUP BY item_id
