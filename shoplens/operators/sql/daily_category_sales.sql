WITH clean_transactions AS (
  SELECT transaction_id, trim(customer_id, ' ') AS customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, total_amount, payment_method,
         coalesce(status, 'unknown') AS status, order_date, delivery_date, shipping_country, shipping_city
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(total_amount) AND total_amount > 0 AND quantity > 0
)
SELECT CAST(CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                 THEN try_cast(order_date AS TIMESTAMP) END AS DATE) AS order_day,
       category, count(*) AS total_orders, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_revenue
FROM clean_transactions GROUP BY ALL
ORDER BY order_day ASC NULLS FIRST, total_revenue DESC, category ASC NULLS FIRST
