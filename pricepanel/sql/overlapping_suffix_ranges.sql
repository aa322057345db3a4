WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY signature, code_group, code_ref
    ORDER BY valid_from, valid_to, description_suffix NULLS FIRST) AS k
  FROM description_suffixes WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL
)
SELECT a.signature, a.code_group, a.code_ref, a.valid_from AS valid_from_a, a.valid_to AS valid_to_a,
  b.valid_from AS valid_from_b, b.valid_to AS valid_to_b
FROM r a JOIN r b ON a.signature = b.signature AND a.code_group = b.code_group AND a.code_ref = b.code_ref
  AND a.k < b.k AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
