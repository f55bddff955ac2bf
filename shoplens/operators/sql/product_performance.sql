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
product_sales AS (
  SELECT product_id, count(*) AS total_sold, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_revenue
  FROM clean_transactions GROUP BY product_id
),
product_ratings AS (
  SELECT product_id, CAST((sum(rating) * 200 + count(rating)) // (2 * count(rating)) AS DOUBLE) / 100 AS avg_rating, count(*) AS review_count
  FROM clean_reviews GROUP BY product_id
),
product_performance AS (
  SELECT s.product_id, s.total_sold, s.total_revenue, r.avg_rating, r.review_count
  FROM product_sales s LEFT JOIN product_ratings r ON r.product_id = s.product_id
)
SELECT * FROM product_performance
