SELECT DISTINCT k.tag, k.node_key,
  CASE WHEN k.node_key IS NULL THEN 'undecodable' WHEN k.node_key LIKE '0%' THEN 'bad_prefix' ELSE 'no_node' END AS reason
FROM {{tag_keys}} k
WHERE k.tag NOT IN (SELECT tag FROM {{tag_mapping}} m)
