WITH clean_transactions AS (
  SELECT transaction_id, trim(customer_id, ' ') AS customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, total_amount, payment_method,
         coalesce(status, 'unknown') AS status, order_date, delivery_date, shipping_country, shipping_city
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(total_amount) AND total_amount > 0 AND quantity > 0
),
bought AS (SELECT DISTINCT customer_id, product_id FROM clean_transactions WHERE product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS also_bought, count(*) AS buyers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY buyers_both DESC, also_bought) AS position FROM pairs
)
SELECT r.product_id, r.position, r.also_bought, r.buyers_both, r.buyers_both / p.n AS confidence,
       (r.buyers_both / p.n) / (o.n / (SELECT count(DISTINCT customer_id) FROM bought)) AS lift
FROM ranked r JOIN buyers p ON p.product_id = r.product_id JOIN buyers o ON o.product_id = r.also_bought
WHERE r.position <= 10
