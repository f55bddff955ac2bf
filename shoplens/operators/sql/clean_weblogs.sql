WITH clean_weblogs AS (
  SELECT session_id,
         CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              THEN try_cast("timestamp" AS TIMESTAMP) END AS "timestamp",
         trim(customer_id, ' ') AS customer_id, ip_address, method, page, status_code,
         response_time_ms, device, browser, country, bytes_transferred
  FROM weblogs
  WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL AND page IS NOT NULL
    AND status_code IS NOT NULL AND response_time_ms > 0
)
SELECT * FROM clean_weblogs
