SELECT hierarchy_id, CAST(node_id AS VARCHAR) AS node_id, item_id, count(*) AS copies
FROM hierarchy GROUP BY 1, 2, 3 HAVING count(*) >= 2
