SELECT o.grain, o.period_id, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', c.last_day, CAST(timezone('UTC', o.received_at) AS DATE)) > 28) AS late_rows,
  CAST(max(date_diff('day', c.last_day, CAST(timezone('UTC', o.received_at) AS DATE))) AS INTEGER) AS max_delay_days
FROM observations o JOIN calendar c ON o.grain = c.grain AND o.period_id = c.period_id
GROUP BY o.grain, o.period_id
