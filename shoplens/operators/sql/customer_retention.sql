WITH clean_transactions AS (
  SELECT transaction_id, trim(customer_id, ' ') AS customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, total_amount, payment_method,
         coalesce(status, 'unknown') AS status, order_date, delivery_date, shipping_country, shipping_city
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(total_amount) AND total_amount > 0 AND quantity > 0
),
orders AS (
  SELECT customer_id, total_amount, CAST(date_trunc('week', CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(order_date AS TIMESTAMP) END) AS DATE) AS week FROM clean_transactions
),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM orders WHERE week IS NOT NULL GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, (o.week - c.cohort_week) // 7 AS weeks_later, s.cohort_size, count(DISTINCT o.customer_id) AS active_customers,
       count(DISTINCT o.customer_id) / s.cohort_size AS retention, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS revenue
FROM orders o JOIN cohorts c ON c.customer_id = o.customer_id JOIN sizes s ON s.cohort_week = c.cohort_week
WHERE o.week IS NOT NULL GROUP BY c.cohort_week, o.week, s.cohort_size
