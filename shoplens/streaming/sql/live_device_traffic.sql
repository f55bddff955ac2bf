WITH weblogs_messages AS (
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
)
SELECT device, count(*) AS hits,
       CASE WHEN count(response_time_ms) > 0 THEN CAST(sign(CAST(sum(response_time_ms) AS HUGEINT)) * ((abs(CAST(sum(response_time_ms) AS HUGEINT)) * 200 + count(response_time_ms)) // (2 * count(response_time_ms))) AS DOUBLE) / 100 END AS avg_response_ms,
       CAST((CAST(count(*) FILTER (WHERE status_code >= 500) AS HUGEINT) * 20000 + count(*))
            // (2 * count(*)) AS DOUBLE) / 100 AS server_error_pct
FROM weblogs_live GROUP BY device ORDER BY hits DESC, device ASC NULLS FIRST
