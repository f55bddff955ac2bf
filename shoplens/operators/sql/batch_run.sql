WITH clean_weblogs AS (
  SELECT session_id,
         CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              THEN try_cast("timestamp" AS TIMESTAMP) END AS "timestamp",
         trim(customer_id, ' ') AS customer_id, ip_address, method, page, status_code,
         response_time_ms, device, browser, country, bytes_transferred
  FROM weblogs
  WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL AND page IS NOT NULL
    AND status_code IS NOT NULL AND response_time_ms > 0
),
clean_transactions AS (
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
clean_social AS (
  SELECT post_id, trim(customer_id, ' ') AS customer_id, platform, content, sentiment, hashtags,
         likes, shares, comments, posted_at, country, is_mention
  FROM social_posts
  WHERE post_id IS NOT NULL AND customer_id IS NOT NULL AND platform IS NOT NULL AND content IS NOT NULL
),
customer_web AS (
  SELECT customer_id, count(session_id) AS total_sessions, count(DISTINCT page) AS unique_pages_visited,
         CAST(sum(response_time_ms) AS DOUBLE) / count(response_time_ms) AS avg_response_time,
         count(DISTINCT device) AS device_count
  FROM clean_weblogs GROUP BY customer_id
),
customer_orders AS (
  SELECT customer_id, count(*) AS total_orders, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_spent,
         CAST((CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_order_value, max(total_amount) AS max_order_value,
         count(DISTINCT category) AS categories_purchased
  FROM clean_transactions GROUP BY customer_id
),
customer_reviews AS (
  SELECT customer_id, count(*) AS total_reviews, CAST((sum(rating) * 200 + count(rating)) // (2 * count(rating)) AS DOUBLE) / 100 AS avg_rating_given,
         CAST(sum(helpful_votes) AS BIGINT) AS total_helpful_votes
  FROM clean_reviews GROUP BY customer_id
),
customer_social AS (
  SELECT customer_id, count(*) AS total_posts, count(DISTINCT platform) AS platforms_used,
         CAST(sum(likes) AS BIGINT) AS total_likes_received, CAST(sum(shares) AS BIGINT) AS total_shares
  FROM clean_social GROUP BY customer_id
),
customer_360 AS (
  SELECT w.customer_id, w.total_sessions, w.unique_pages_visited, w.avg_response_time, w.device_count,
         o.total_orders, o.total_spent, o.avg_order_value, o.max_order_value, o.categories_purchased,
         r.total_reviews, r.avg_rating_given, r.total_helpful_votes,
         s.total_posts, s.platforms_used, s.total_likes_received, s.total_shares
  FROM customer_web w
  LEFT JOIN customer_orders o ON o.customer_id = w.customer_id
  LEFT JOIN customer_reviews r ON r.customer_id = w.customer_id
  LEFT JOIN customer_social s ON s.customer_id = w.customer_id
),
sales_by_category AS (
  SELECT category, count(*) AS total_orders, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_revenue,
         CAST((CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_order_value, CAST((CAST(sum(CAST(discount_pct AS DECIMAL(18,10))) * 10000000000 AS HUGEINT) * 2 + count(discount_pct) * 1000000) // (2 * count(discount_pct) * 1000000) AS DOUBLE) / 10000 AS avg_discount
  FROM clean_transactions GROUP BY category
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
),
payment_methods AS (
  SELECT payment_method, count(*) AS total_transactions, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS total_value
  FROM clean_transactions GROUP BY payment_method
),
traffic_by_device AS (
  SELECT device, count(session_id) AS total_sessions,
         CAST(sum(response_time_ms) AS DOUBLE) / count(response_time_ms) AS avg_response_time,
         sum(response_time_ms) AS ms_sum, count(response_time_ms) AS ms_rows
  FROM clean_weblogs GROUP BY device
)
SELECT 'clean_weblogs' AS dataset, (SELECT count(*) FROM clean_weblogs) AS "rows"
UNION ALL SELECT 'clean_transactions', (SELECT count(*) FROM clean_transactions)
UNION ALL SELECT 'clean_reviews', (SELECT count(*) FROM clean_reviews)
UNION ALL SELECT 'clean_social', (SELECT count(*) FROM clean_social)
UNION ALL SELECT 'customer_360', (SELECT count(*) FROM customer_360)
UNION ALL SELECT 'sales_by_category', (SELECT count(*) FROM sales_by_category)
UNION ALL SELECT 'product_performance', (SELECT count(*) FROM product_performance)
UNION ALL SELECT 'payment_methods', (SELECT count(*) FROM payment_methods)
UNION ALL SELECT 'traffic_by_device', (SELECT count(*) FROM traffic_by_device)
