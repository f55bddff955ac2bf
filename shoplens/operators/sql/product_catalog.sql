WITH clean_transactions AS (
  SELECT transaction_id, trim(customer_id, ' ') AS customer_id, product_id, product_name, category,
         quantity, unit_price, discount_pct, total_amount, payment_method,
         coalesce(status, 'unknown') AS status, order_date, delivery_date, shipping_country, shipping_city
  FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL
    AND NOT isnan(total_amount) AND total_amount > 0 AND quantity > 0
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
orders AS (
  SELECT product_id, product_name, category, NULL AS live_category, unit_price,
         CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(order_date AS TIMESTAMP) END AS order_time
  FROM clean_transactions
  UNION ALL
  SELECT product_id, NULL, NULL, category, unit_price, "timestamp" FROM transactions_live
),
products AS (
  SELECT product_id FROM orders UNION SELECT product_id FROM reviews_live
  UNION SELECT product_id FROM reviews
  WHERE review_id IS NOT NULL AND customer_id IS NOT NULL AND review_text IS NOT NULL AND rating BETWEEN 1 AND 5
),
names AS (
  SELECT product_id, product_name, count(*) OVER (PARTITION BY product_id) AS variants,
         row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_name) AS place
  FROM orders WHERE product_name IS NOT NULL GROUP BY product_id, product_name
),
categories AS (
  SELECT product_id, category, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) AS place
  FROM orders WHERE category IS NOT NULL GROUP BY product_id, category
),
live_categories AS (
  SELECT product_id, live_category, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, live_category) AS place
  FROM orders WHERE live_category IS NOT NULL GROUP BY product_id, live_category
),
prices AS (
  SELECT product_id, unit_price, order_time, row_number() OVER (PARTITION BY product_id ORDER BY order_time DESC, unit_price DESC) AS place
  FROM orders WHERE order_time IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
)
SELECT p.product_id, n.product_name, coalesce(n.variants, 0) AS name_variants, coalesce(c.category, l.live_category) AS category,
       r.unit_price AS latest_price, r.order_time AS priced_at
FROM products p
LEFT JOIN names n ON n.product_id = p.product_id AND n.place = 1
LEFT JOIN categories c ON c.product_id = p.product_id AND c.place = 1
LEFT JOIN live_categories l ON l.product_id = p.product_id AND l.place = 1
LEFT JOIN prices r ON r.product_id = p.product_id AND r.place = 1
WHERE p.product_id IS NOT NULL
