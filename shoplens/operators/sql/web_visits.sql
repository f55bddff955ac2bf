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
hits AS (
  SELECT customer_id, "timestamp" AS t, regexp_replace(lower(split_part(page, '?', 1)), '/$', '') AS p FROM clean_weblogs WHERE "timestamp" IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY customer_id ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM hits
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM marked
),
visits AS (
  SELECT customer_id, min(t) AS visit_start, max(t) AS visit_end, count(*) AS hits, bool_or(p = '/product') AS saw_product,
         bool_or(p = '/cart') AS saw_cart, bool_or(p = '/checkout') AS saw_checkout
  FROM numbered GROUP BY customer_id, visit
),
bought AS (
  SELECT v.customer_id, v.visit_start, count(*) AS orders, CAST(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT) AS DOUBLE) / 100 AS order_value
  FROM visits v JOIN clean_transactions o ON o.customer_id = v.customer_id
    AND CASE WHEN regexp_matches(o.order_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN try_cast(o.order_date AS TIMESTAMP) END BETWEEN v.visit_start AND v.visit_end + INTERVAL 30 MINUTE
  GROUP BY ALL
)
SELECT v.*, coalesce(b.orders, 0) AS orders, b.order_value
FROM visits v LEFT JOIN bought b ON b.customer_id = v.customer_id AND b.visit_start = v.visit_start
