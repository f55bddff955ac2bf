WITH clean_transactions AS (
  SELECT transaction_id, trim(customer_id, ' ') AS customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, total_amount, payment_method,
         coalesce(status, 'unknown') AS status, order_date, delivery_date, shipping_country, shipping_city
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(total_amount) AND total_amount > 0 AND quantity > 0
),
buyers AS (
  SELECT customer_id, max(CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(order_date AS TIMESTAMP) END) AS last_order, count(*) AS total_orders, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_spent
  FROM clean_transactions GROUP BY customer_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS monetary_score
FROM buyers
