SELECT transaction_id, quantity, unit_price, discount_pct, total_amount, line_total,
       line_total = total_amount AS matches
FROM (
  SELECT *, CASE WHEN quantity IS NULL OR unit_price IS NULL OR discount_pct IS NULL
                   OR isnan(unit_price) OR isinf(unit_price) OR isnan(discount_pct) OR isinf(discount_pct) THEN NULL
                 ELSE CAST(round(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(24,8))
                                 * (1 - CAST(discount_pct AS DECIMAL(18,10))), 2) AS DOUBLE) END AS line_total
  FROM transactions
)
