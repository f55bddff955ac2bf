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
)
SELECT 'weblogs' AS feed, (SELECT count(*) FROM weblogs) AS raw_rows, (SELECT count(*) FROM clean_weblogs) AS clean_rows
UNION ALL SELECT 'transactions', (SELECT count(*) FROM transactions), (SELECT count(*) FROM clean_transactions)
UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), (SELECT count(*) FROM clean_reviews)
UNION ALL SELECT 'social', (SELECT count(*) FROM social_posts), (SELECT count(*) FROM clean_social)
