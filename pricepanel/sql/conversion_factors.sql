SELECT * FROM {{factor_text}} f
