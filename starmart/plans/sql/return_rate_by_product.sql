WITH named AS (
  SELECT p.product_id, coalesce(c.product_category_name_english, 'sin_categoria') AS category
  FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
),
held AS (SELECT DISTINCT i.order_id, n.category FROM order_items i LEFT JOIN named n USING (product_id))
SELECT category, year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month,
       count(*) AS n_orders, count(*) FILTER (order_status = 'canceled') AS n_canceled, 100.0 * n_canceled / n_orders AS pct_canceled
FROM held JOIN shop_orders USING (order_id) GROUP BY ALL
