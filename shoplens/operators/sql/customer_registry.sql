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
transactions_messages AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts, decode(value) AS v
  FROM topic_messages WHERE topic = 'live-transactions'
),
transactions_checked AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN
      json_type(v, '$.transaction_id') IS NOT NULL
      AND json_type(v, '$.customer_id') IS NOT NULL
      AND json_type(v, '$.product_id') IS NOT NULL
      AND json_type(v, '$.category') IS NOT NULL
      AND json_type(v, '$.quantity') IS NOT NULL
      AND json_type(v, '$.unit_price') IS NOT NULL
      AND json_type(v, '$.discount_pct') IS NOT NULL
      AND json_type(v, '$.total_amount') IS NOT NULL
      AND json_type(v, '$.payment_method') IS NOT NULL
      AND json_type(v, '$.status') IS NOT NULL
      AND json_type(v, '$.timestamp') IS NOT NULL
      AND json_type(v, '$.transaction_id') <> 'NULL'
      AND (json_type(v, '$.transaction_id') = 'NULL' OR (json_type(v, '$.transaction_id') = 'VARCHAR' AND length(json_extract_string(v, '$.transaction_id')) <= 50))
      AND (json_type(v, '$.customer_id') = 'NULL' OR (json_type(v, '$.customer_id') = 'VARCHAR' AND length(json_extract_string(v, '$.customer_id')) <= 20))
      AND (json_type(v, '$.product_id') = 'NULL' OR (json_type(v, '$.product_id') = 'VARCHAR' AND length(json_extract_string(v, '$.product_id')) <= 20))
      AND (json_type(v, '$.category') = 'NULL' OR (json_type(v, '$.category') = 'VARCHAR' AND length(json_extract_string(v, '$.category')) <= 50))
      AND (json_type(v, '$.quantity') = 'NULL' OR (json_type(v, '$.quantity') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(v, '$.quantity') AS INTEGER) IS NOT NULL))
      AND (json_type(v, '$.unit_price') = 'NULL' OR json_type(v, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (json_type(v, '$.discount_pct') = 'NULL' OR json_type(v, '$.discount_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (json_type(v, '$.total_amount') = 'NULL' OR json_type(v, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND (json_type(v, '$.payment_method') = 'NULL' OR (json_type(v, '$.payment_method') = 'VARCHAR' AND length(json_extract_string(v, '$.payment_method')) <= 50))
      AND (json_type(v, '$.status') = 'NULL' OR (json_type(v, '$.status') = 'VARCHAR' AND length(json_extract_string(v, '$.status')) <= 20))
      AND (json_type(v, '$.timestamp') = 'VARCHAR' AND regexp_matches(json_extract_string(v, '$.timestamp'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) IS NOT NULL)
    ELSE false END AS valid
  FROM transactions_messages
),
transactions_live AS (
  SELECT "transaction_id", "customer_id", "product_id", "category", "quantity", "unit_price", "discount_pct", "total_amount", "payment_method", "status", "timestamp" FROM (
    SELECT json_extract_string(v, '$.transaction_id') AS transaction_id, json_extract_string(v, '$.customer_id') AS customer_id, json_extract_string(v, '$.product_id') AS product_id, json_extract_string(v, '$.category') AS category, try_cast(json_extract_string(v, '$.quantity') AS INTEGER) AS quantity, try_cast(json_extract_string(v, '$.unit_price') AS DOUBLE) AS unit_price, try_cast(json_extract_string(v, '$.discount_pct') AS DOUBLE) AS discount_pct, try_cast(json_extract_string(v, '$.total_amount') AS DOUBLE) AS total_amount, json_extract_string(v, '$.payment_method') AS payment_method, json_extract_string(v, '$.status') AS status, try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS "timestamp",
           row_number() OVER (PARTITION BY json_extract_string(v, '$.transaction_id')
                              ORDER BY broker_ts, "partition", "offset") AS rn
    FROM transactions_checked WHERE valid
  ) WHERE rn = 1
),
weblogs_messages AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts, decode(value) AS v
  FROM topic_messages WHERE topic = 'live-weblogs'
),
weblogs_checked AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN
      json_type(v, '$.session_id') IS NOT NULL
      AND json_type(v, '$.customer_id') IS NOT NULL
      AND json_type(v, '$.ip_address') IS NOT NULL
      AND json_type(v, '$.method') IS NOT NULL
      AND json_type(v, '$.page') IS NOT NULL
      AND json_type(v, '$.status_code') IS NOT NULL
      AND json_type(v, '$.response_time_ms') IS NOT NULL
      AND json_type(v, '$.device') IS NOT NULL
      AND json_type(v, '$.country') IS NOT NULL
      AND json_type(v, '$.timestamp') IS NOT NULL
      AND json_type(v, '$.session_id') <> 'NULL'
      AND (json_type(v, '$.session_id') = 'NULL' OR (json_type(v, '$.session_id') = 'VARCHAR' AND length(json_extract_string(v, '$.session_id')) <= 100))
      AND (json_type(v, '$.customer_id') = 'NULL' OR (json_type(v, '$.customer_id') = 'VARCHAR' AND length(json_extract_string(v, '$.customer_id')) <= 20))
      AND (json_type(v, '$.ip_address') = 'NULL' OR (json_type(v, '$.ip_address') = 'VARCHAR' AND length(json_extract_string(v, '$.ip_address')) <= 20))
      AND (json_type(v, '$.method') = 'NULL' OR (json_type(v, '$.method') = 'VARCHAR' AND length(json_extract_string(v, '$.method')) <= 10))
      AND (json_type(v, '$.page') = 'NULL' OR (json_type(v, '$.page') = 'VARCHAR' AND length(json_extract_string(v, '$.page')) <= 100))
      AND (json_type(v, '$.status_code') = 'NULL' OR (json_type(v, '$.status_code') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(v, '$.status_code') AS INTEGER) IS NOT NULL))
      AND (json_type(v, '$.response_time_ms') = 'NULL' OR (json_type(v, '$.response_time_ms') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(v, '$.response_time_ms') AS INTEGER) IS NOT NULL))
      AND (json_type(v, '$.device') = 'NULL' OR (json_type(v, '$.device') = 'VARCHAR' AND length(json_extract_string(v, '$.device')) <= 20))
      AND (json_type(v, '$.country') = 'NULL' OR (json_type(v, '$.country') = 'VARCHAR' AND length(json_extract_string(v, '$.country')) <= 10))
      AND (json_type(v, '$.timestamp') = 'VARCHAR' AND regexp_matches(json_extract_string(v, '$.timestamp'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) IS NOT NULL)
    ELSE false END AS valid
  FROM weblogs_messages
),
weblogs_live AS (
  SELECT "session_id", "customer_id", "ip_address", "method", "page", "status_code", "response_time_ms", "device", "country", "timestamp" FROM (
    SELECT json_extract_string(v, '$.session_id') AS session_id, json_extract_string(v, '$.customer_id') AS customer_id, json_extract_string(v, '$.ip_address') AS ip_address, json_extract_string(v, '$.method') AS method, json_extract_string(v, '$.page') AS page, try_cast(json_extract_string(v, '$.status_code') AS INTEGER) AS status_code, try_cast(json_extract_string(v, '$.response_time_ms') AS INTEGER) AS response_time_ms, json_extract_string(v, '$.device') AS device, json_extract_string(v, '$.country') AS country, try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS "timestamp",
           row_number() OVER (PARTITION BY json_extract_string(v, '$.session_id')
                              ORDER BY broker_ts, "partition", "offset") AS rn
    FROM weblogs_checked WHERE valid
  ) WHERE rn = 1
),
reviews_messages AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts, decode(value) AS v
  FROM topic_messages WHERE topic = 'live-reviews'
),
reviews_checked AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN
      json_type(v, '$.review_id') IS NOT NULL
      AND json_type(v, '$.customer_id') IS NOT NULL
      AND json_type(v, '$.product_id') IS NOT NULL
      AND json_type(v, '$.rating') IS NOT NULL
      AND json_type(v, '$.review_text') IS NOT NULL
      AND json_type(v, '$.verified_purchase') IS NOT NULL
      AND json_type(v, '$.timestamp') IS NOT NULL
      AND json_type(v, '$.review_id') <> 'NULL'
      AND (json_type(v, '$.review_id') = 'NULL' OR (json_type(v, '$.review_id') = 'VARCHAR' AND length(json_extract_string(v, '$.review_id')) <= 50))
      AND (json_type(v, '$.customer_id') = 'NULL' OR (json_type(v, '$.customer_id') = 'VARCHAR' AND length(json_extract_string(v, '$.customer_id')) <= 20))
      AND (json_type(v, '$.product_id') = 'NULL' OR (json_type(v, '$.product_id') = 'VARCHAR' AND length(json_extract_string(v, '$.product_id')) <= 20))
      AND (json_type(v, '$.rating') = 'NULL' OR (json_type(v, '$.rating') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(v, '$.rating') AS INTEGER) IS NOT NULL))
      AND (json_type(v, '$.review_text') = 'NULL' OR (json_type(v, '$.review_text') = 'VARCHAR'))
      AND (json_type(v, '$.verified_purchase') = 'NULL' OR json_type(v, '$.verified_purchase') = 'BOOLEAN')
      AND (json_type(v, '$.timestamp') = 'VARCHAR' AND regexp_matches(json_extract_string(v, '$.timestamp'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) IS NOT NULL)
    ELSE false END AS valid
  FROM reviews_messages
),
reviews_live AS (
  SELECT "review_id", "customer_id", "product_id", "rating", "review_text", "verified_purchase", "timestamp" FROM (
    SELECT json_extract_string(v, '$.review_id') AS review_id, json_extract_string(v, '$.customer_id') AS customer_id, json_extract_string(v, '$.product_id') AS product_id, try_cast(json_extract_string(v, '$.rating') AS INTEGER) AS rating, json_extract_string(v, '$.review_text') AS review_text, try_cast(json_extract_string(v, '$.verified_purchase') AS BOOLEAN) AS verified_purchase, try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS "timestamp",
           row_number() OVER (PARTITION BY json_extract_string(v, '$.review_id')
                              ORDER BY broker_ts, "partition", "offset") AS rn
    FROM reviews_checked WHERE valid
  ) WHERE rn = 1
),
social_messages AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts, decode(value) AS v
  FROM topic_messages WHERE topic = 'live-social'
),
social_checked AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN
      json_type(v, '$.post_id') IS NOT NULL
      AND json_type(v, '$.customer_id') IS NOT NULL
      AND json_type(v, '$.platform') IS NOT NULL
      AND json_type(v, '$.content') IS NOT NULL
      AND json_type(v, '$.sentiment') IS NOT NULL
      AND json_type(v, '$.likes') IS NOT NULL
      AND json_type(v, '$.timestamp') IS NOT NULL
      AND json_type(v, '$.post_id') <> 'NULL'
      AND (json_type(v, '$.post_id') = 'NULL' OR (json_type(v, '$.post_id') = 'VARCHAR' AND length(json_extract_string(v, '$.post_id')) <= 50))
      AND (json_type(v, '$.customer_id') = 'NULL' OR (json_type(v, '$.customer_id') = 'VARCHAR' AND length(json_extract_string(v, '$.customer_id')) <= 20))
      AND (json_type(v, '$.platform') = 'NULL' OR (json_type(v, '$.platform') = 'VARCHAR' AND length(json_extract_string(v, '$.platform')) <= 20))
      AND (json_type(v, '$.content') = 'NULL' OR (json_type(v, '$.content') = 'VARCHAR'))
      AND (json_type(v, '$.sentiment') = 'NULL' OR (json_type(v, '$.sentiment') = 'VARCHAR' AND length(json_extract_string(v, '$.sentiment')) <= 20))
      AND (json_type(v, '$.likes') = 'NULL' OR (json_type(v, '$.likes') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(v, '$.likes') AS INTEGER) IS NOT NULL))
      AND (json_type(v, '$.timestamp') = 'VARCHAR' AND regexp_matches(json_extract_string(v, '$.timestamp'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') AND try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) IS NOT NULL)
    ELSE false END AS valid
  FROM social_messages
),
social_live AS (
  SELECT "post_id", "customer_id", "platform", "content", "sentiment", "likes", "timestamp" FROM (
    SELECT json_extract_string(v, '$.post_id') AS post_id, json_extract_string(v, '$.customer_id') AS customer_id, json_extract_string(v, '$.platform') AS platform, json_extract_string(v, '$.content') AS content, json_extract_string(v, '$.sentiment') AS sentiment, try_cast(json_extract_string(v, '$.likes') AS INTEGER) AS likes, try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMP) AS "timestamp",
           row_number() OVER (PARTITION BY json_extract_string(v, '$.post_id')
                              ORDER BY broker_ts, "partition", "offset") AS rn
    FROM social_checked WHERE valid
  ) WHERE rn = 1
),
records AS (
  SELECT customer_id, 'transactions' AS kind, 0 AS live, CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(order_date AS TIMESTAMP) END AS t FROM clean_transactions
  UNION ALL SELECT customer_id, 'weblogs' AS kind, 0 AS live, "timestamp" AS t FROM clean_weblogs
  UNION ALL SELECT customer_id, 'reviews' AS kind, 0 AS live, CASE WHEN regexp_matches(review_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(review_date AS TIMESTAMP) END AS t FROM clean_reviews
  UNION ALL SELECT customer_id, 'social' AS kind, 0 AS live, CASE WHEN regexp_matches(posted_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(posted_at AS TIMESTAMP) END AS t FROM clean_social
  UNION ALL SELECT customer_id, 'transactions', 1, "timestamp" FROM transactions_live
  UNION ALL SELECT customer_id, 'weblogs', 1, "timestamp" FROM weblogs_live
  UNION ALL SELECT customer_id, 'reviews', 1, "timestamp" FROM reviews_live
  UNION ALL SELECT customer_id, 'social', 1, "timestamp" FROM social_live
)
SELECT upper(trim(customer_id, ' 	')) AS customer_id, count(DISTINCT customer_id) AS id_variants, sum(1 - live)::BIGINT AS batch_records,
       sum(live)::BIGINT AS live_records, count(DISTINCT kind) AS sources, min(t) AS first_seen, max(t) AS last_seen
FROM records WHERE trim(customer_id, ' 	') <> '' GROUP BY upper(trim(customer_id, ' 	'))
