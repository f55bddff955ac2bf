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
),
named AS (
  SELECT b.customer_id, r.also_bought AS recommended, r.buyers_both, b.product_id
  FROM bought b JOIN ranked r ON r.product_id = b.product_id AND r.position <= 10
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.product_id = r.also_bought)
),
strongest AS (SELECT *, row_number() OVER (PARTITION BY customer_id, recommended ORDER BY buyers_both DESC, product_id) AS n FROM named),
scored AS (
  SELECT customer_id, recommended, sum(buyers_both)::BIGINT AS score, max(CASE WHEN n = 1 THEN product_id END) AS because_of
  FROM strongest GROUP BY customer_id, recommended
),
placed AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, recommended) AS position FROM scored)
SELECT customer_id, position, recommended, score, because_of FROM placed WHERE position <= 10
