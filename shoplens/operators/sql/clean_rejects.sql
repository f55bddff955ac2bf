WITH charged AS (
  SELECT 'weblogs' AS feed,
         CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN "timestamp" IS NULL THEN 'timestamp'
              WHEN page IS NULL THEN 'page' WHEN status_code IS NULL THEN 'status_code'
              WHEN response_time_ms IS NULL OR response_time_ms <= 0 THEN 'response_time_ms' END AS reason
  FROM weblogs
  UNION ALL
  SELECT 'transactions',
         CASE WHEN transaction_id IS NULL THEN 'transaction_id' WHEN customer_id IS NULL THEN 'customer_id'
              WHEN total_amount IS NULL OR isnan(total_amount) OR total_amount <= 0 THEN 'total_amount'
              WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END
  FROM transactions
  UNION ALL
  SELECT 'reviews',
         CASE WHEN review_id IS NULL THEN 'review_id' WHEN customer_id IS NULL THEN 'customer_id'
              WHEN rating IS NULL THEN 'rating' WHEN review_text IS NULL THEN 'review_text'
              WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating' END
  FROM reviews
  UNION ALL
  SELECT 'social',
         CASE WHEN post_id IS NULL THEN 'post_id' WHEN customer_id IS NULL THEN 'customer_id'
              WHEN platform IS NULL THEN 'platform' WHEN content IS NULL THEN 'content' END
  FROM social_posts
)
SELECT feed, reason, count(*) AS dropped_rows FROM charged WHERE reason IS NOT NULL GROUP BY feed, reason
