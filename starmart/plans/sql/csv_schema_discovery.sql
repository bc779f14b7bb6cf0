WITH held AS (
  SELECT 'shop_orders' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) ON COLUMNS(*) INTO NAME column_name VALUE value) UNION ALL
  SELECT 'shop_orders', column_name, NULL FROM (DESCRIBE shop_orders) UNION ALL
  SELECT 'order_items' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM order_items) ON COLUMNS(*) INTO NAME column_name VALUE value) UNION ALL
  SELECT 'order_items', column_name, NULL FROM (DESCRIBE order_items) UNION ALL
  SELECT 'order_payments' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM order_payments) ON COLUMNS(*) INTO NAME column_name VALUE value) UNION ALL
  SELECT 'order_payments', column_name, NULL FROM (DESCRIBE order_payments) UNION ALL
  SELECT 'order_reviews' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM order_reviews) ON COLUMNS(*) INTO NAME column_name VALUE value) UNION ALL
  SELECT 'order_reviews', column_name, NULL FROM (DESCRIBE order_reviews) UNION ALL
  SELECT 'shop_customers' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) ON COLUMNS(*) INTO NAME column_name VALUE value) UNION ALL
  SELECT 'shop_customers', column_name, NULL FROM (DESCRIBE shop_customers) UNION ALL
  SELECT 'products' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM products) ON COLUMNS(*) INTO NAME column_name VALUE value) UNION ALL
  SELECT 'products', column_name, NULL FROM (DESCRIBE products) UNION ALL
  SELECT 'sellers' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM sellers) ON COLUMNS(*) INTO NAME column_name VALUE value) UNION ALL
  SELECT 'sellers', column_name, NULL FROM (DESCRIBE sellers) UNION ALL
  SELECT 'category_names' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM category_names) ON COLUMNS(*) INTO NAME column_name VALUE value) UNION ALL
  SELECT 'category_names', column_name, NULL FROM (DESCRIBE category_names) UNION ALL
  SELECT 'geolocation' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM geolocation) ON COLUMNS(*) INTO NAME column_name VALUE value) UNION ALL
  SELECT 'geolocation', column_name, NULL FROM (DESCRIBE geolocation)
)
SELECT table_name, column_name, count(value) AS n_values,
       CASE WHEN count(value) = 0 THEN 'text'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]*)') AND try_cast(value AS BIGINT) IS NOT NULL) FILTER (value IS NOT NULL) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE]-?[0-9]+)?')) THEN 'decimal'
            WHEN bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(value AS TIMESTAMP) IS NOT NULL) FILTER (value IS NOT NULL) THEN 'timestamp'
            ELSE 'text' END AS found_type
FROM held GROUP BY table_name, column_name
