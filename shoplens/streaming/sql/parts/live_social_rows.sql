WITH social_messages AS (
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
)
SELECT * FROM social_live
