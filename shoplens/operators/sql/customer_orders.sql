WITH clean_transactions AS (
  SELECT transaction_id, trim(customer_id, ' ') AS customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, total_amount, payment_method,
         coalesce(status, 'unknown') AS status, order_date, delivery_date, shipping_country, shipping_city
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(total_amount) AND total_amount > 0 AND quantity > 0
),
customer_orders AS (
  SELECT customer_id, count(*) AS total_orders, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_spent,
         CAST((CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_order_value, max(total_amount) AS max_order_value,
         count(DISTINCT category) AS categories_purchased
  FROM clean_transactions GROUP BY customer_id
)
SELECT * FROM customer_orders
