WITH clean_transactions AS (
  SELECT transaction_id, trim(customer_id, ' ') AS customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, total_amount, payment_method,
         coalesce(status, 'unknown') AS status, order_date, delivery_date, shipping_country, shipping_city
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(total_amount) AND total_amount > 0 AND quantity > 0
),
clean_reviews AS (
  SELECT review_id, trim(customer_id, ' ') AS customer_id, product_id, rating, review_text,
         helpful_votes, verified_purchase, review_date, language
  FROM reviews
  WHERE review_id IS NOT NULL AND customer_id IS NOT NULL AND rating IS NOT NULL
    AND review_text IS NOT NULL AND rating BETWEEN 1 AND 5
),
orders AS (SELECT customer_id, product_id, CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(order_date AS TIMESTAMP) END AS ordered FROM clean_transactions),
reviewed AS (SELECT row_number() OVER () AS n, *, CASE WHEN regexp_matches(review_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(review_date AS TIMESTAMP) END AS reviewed_at FROM clean_reviews),
checked AS (
  SELECT r.n, max(o.ordered) AS bought_at FROM reviewed r
  JOIN orders o ON o.customer_id = r.customer_id AND o.product_id = r.product_id AND o.ordered <= r.reviewed_at GROUP BY r.n
)
SELECT r.review_id, r.customer_id, r.product_id, r.verified_purchase, r.reviewed_at, c.bought_at,
       CASE WHEN r.product_id IS NOT NULL AND r.reviewed_at IS NOT NULL THEN r.verified_purchase = (c.bought_at IS NOT NULL) END AS flag_agrees
FROM reviewed r LEFT JOIN checked c ON c.n = r.n
