WITH reviews_messages AS (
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
)
SELECT * FROM reviews_live
