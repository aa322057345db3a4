SELECT grain, period_id, item_id, count(DISTINCT shop_id) AS shops, count(*) AS records
FROM observations WHERE record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE')
GROUP BY grain, period_id, item_id
