WITH clean_transactions AS (
  SELECT transaction_id, trim(customer_id, ' ') AS customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, total_amount, payment_method,
         coalesce(status, 'unknown') AS status, order_date, delivery_date, shipping_country, shipping_city
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(total_amount) AND total_amount > 0 AND quantity > 0
),
payment_methods AS (
  SELECT payment_method, count(*) AS total_transactions, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_value
  FROM clean_transactions GROUP BY payment_method
)
SELECT payment_method, total_transactions, total_value,
       CAST((CAST(total_transactions AS HUGEINT) * 20000 + (SELECT sum(total_transactions) FROM payment_methods)) // (2 * (SELECT sum(total_transactions) FROM payment_methods)) AS DOUBLE) / 100 AS pct_share
FROM payment_methods ORDER BY total_transactions DESC, payment_method ASC NULLS FIRST
