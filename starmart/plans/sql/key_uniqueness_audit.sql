SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns,
       CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id)) AS BIGINT) AS n_distinct_keys,
       CAST((SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS n_copy_rows
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_item_id' AS key_columns,
       CAST((SELECT count(*) FROM order_items) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items GROUP BY order_id, order_item_id)) AS BIGINT) AS n_distinct_keys,
       CAST((SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS n_copy_rows
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id,payment_sequential' AS key_columns,
       CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT order_id, payment_sequential FROM order_payments GROUP BY order_id, payment_sequential)) AS BIGINT) AS n_distinct_keys,
       CAST((SELECT count(*) FROM (SELECT order_id, payment_sequential FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST((SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS n_copy_rows
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_columns,
       CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT review_id FROM order_reviews GROUP BY review_id)) AS BIGINT) AS n_distinct_keys,
       CAST((SELECT count(*) FROM (SELECT review_id FROM order_reviews GROUP BY review_id HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST((SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS BIGINT) AS n_copy_rows
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS key_columns,
       CAST((SELECT count(*) FROM shop_customers) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM shop_customers GROUP BY customer_id)) AS BIGINT) AS n_distinct_keys,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM shop_customers GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST((SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS n_copy_rows
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns,
       CAST((SELECT count(*) FROM products) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT product_id FROM products GROUP BY product_id)) AS BIGINT) AS n_distinct_keys,
       CAST((SELECT count(*) FROM (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS n_copy_rows
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns,
       CAST((SELECT count(*) FROM sellers) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT seller_id FROM sellers GROUP BY seller_id)) AS BIGINT) AS n_distinct_keys,
       CAST((SELECT count(*) FROM (SELECT seller_id FROM sellers GROUP BY seller_id HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST((SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT) AS n_copy_rows
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS key_columns,
       CAST((SELECT count(*) FROM category_names) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT product_category_name FROM category_names GROUP BY product_category_name)) AS BIGINT) AS n_distinct_keys,
       CAST((SELECT count(*) FROM (SELECT product_category_name FROM category_names GROUP BY product_category_name HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST((SELECT count(*) FROM category_names) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS BIGINT) AS n_copy_rows
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS key_columns,
       CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT geolocation_zip_code_prefix FROM geolocation GROUP BY geolocation_zip_code_prefix)) AS BIGINT) AS n_distinct_keys,
       CAST((SELECT count(*) FROM (SELECT geolocation_zip_code_prefix FROM geolocation GROUP BY geolocation_zip_code_prefix HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys,
       CAST((SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS n_copy_rows
