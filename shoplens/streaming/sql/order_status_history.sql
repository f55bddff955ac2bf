WITH transactions_messages AS (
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
sent AS (
  SELECT json_extract_string(v, '$.transaction_id') AS transaction_id, json_extract_string(v, '$.status') AS status, broker_ts,
         row_number() OVER (PARTITION BY json_extract_string(v, '$.transaction_id') ORDER BY broker_ts, "partition", "offset") AS n
  FROM transactions_checked WHERE valid
),
changes AS (
  SELECT s.* FROM sent s LEFT JOIN sent b ON b.transaction_id = s.transaction_id AND b.n = s.n - 1
  WHERE b.n IS NULL OR b.status IS DISTINCT FROM s.status
)
SELECT transaction_id, row_number() OVER runs AS version, status, broker_ts AS valid_from, lead(broker_ts) OVER runs AS valid_to
FROM changes WINDOW runs AS (PARTITION BY transaction_id ORDER BY n)
