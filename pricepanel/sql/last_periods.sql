SELECT period_id, period_label FROM {{weekly_periods}} p
