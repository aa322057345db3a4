SELECT grain, period_id, shop_id, item_id, code_ref, record_type, received_at,
  raw_price, fact_price, regular_price, sales, fact_sales, value, stock, purchase
FROM {{measures}} m
