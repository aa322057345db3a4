SELECT record_type, count(*) AS rows, count(DISTINCT shop_id) AS shops,
  coalesce(record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE'), false) AS known
FROM observations GROUP BY record_type
