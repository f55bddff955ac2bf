WITH clean_transactions AS (
  SELECT transaction_id, trim(customer_id, ' ') AS customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, total_amount, payment_method,
         coalesce(status, 'unknown') AS status, order_date, delivery_date, shipping_country, shipping_city
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(total_amount) AND total_amount > 0 AND quantity > 0
),
sales_by_category AS (
  SELECT category, count(*) AS total_orders, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_revenue,
         CAST((CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_order_value, CAST((CAST(sum(CAST(discount_pct AS DECIMAL(18,10))) * 10000000000 AS HUGEINT) * 2 + count(discount_pct) * 1000000) // (2 * count(discount_pct) * 1000000) AS DOUBLE) / 10000 AS avg_discount
  FROM clean_transactions GROUP BY category
)
SELECT category, total_revenue, total_orders, avg_order_value, avg_discount
FROM sales_by_category ORDER BY total_revenue DESC NULLS FIRST, category ASC NULLS FIRST
