SELECT signature, code_ref, count(*) AS rows, count(DISTINCT description) AS texts
FROM descriptions GROUP BY signature, code_ref HAVING count(*) >= 2
