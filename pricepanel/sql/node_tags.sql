WITH RECURSIVE nodes AS (
  SELECT CAST(node_id AS VARCHAR) AS node_id,
    count(DISTINCT hierarchy_id) AS hierarchies, count(DISTINCT item_id) AS items
  FROM hierarchy GROUP BY 1
),
enc(node_id, rest, txt) AS (
  SELECT node_id, CAST(substr(node_id, 2) AS HUGEINT), ''
  FROM nodes WHERE left(node_id, 1) IN ('1', '2') AND length(node_id) >= 21 AND CAST(substr(node_id, 2) AS HUGEINT) > 0
  UNION ALL
  SELECT node_id, rest // 36, substr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', CAST(rest % 36 AS INTEGER) + 1, 1) || txt
  FROM enc WHERE rest > 0
)
SELECT n.node_id,
  CASE WHEN e.txt IS NOT NULL THEN (CASE left(n.node_id, 1) WHEN '1' THEN 'L' ELSE 'P' END) || e.txt END AS tag,
  n.hierarchies, n.items
FROM nodes n LEFT JOIN (SELECT node_id, txt FROM enc WHERE rest = 0) e ON n.node_id = e.node_id
