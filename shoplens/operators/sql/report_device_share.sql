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
traffic_by_device AS (
  SELECT device, count(session_id) AS total_sessions,
         CAST(sum(response_time_ms) AS DOUBLE) / count(response_time_ms) AS avg_response_time,
         sum(response_time_ms) AS ms_sum, count(response_time_ms) AS ms_rows
  FROM clean_weblogs GROUP BY device
)
SELECT device, total_sessions,
       CAST((CAST(ms_sum AS HUGEINT) * 200 + ms_rows) // (2 * ms_rows) AS DOUBLE) / 100 AS avg_ms,
       CAST((CAST(total_sessions AS HUGEINT) * 20000 + (SELECT sum(total_sessions) FROM traffic_by_device)) // (2 * (SELECT sum(total_sessions) FROM traffic_by_device)) AS DOUBLE) / 100 AS pct_share
FROM traffic_by_device ORDER BY total_sessions DESC, device ASC NULLS FIRST
