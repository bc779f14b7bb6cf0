WITH named AS (
  SELECT p.product_id, coalesce(c.product_category_name_english, 'sin_categoria') AS category
  FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
),
lines AS (SELECT i.*, o.customer_id, o.order_purchase_timestamp AS purchased_at FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.order_status = 'delivered'),
held AS (SELECT DISTINCT order_id, category FROM lines JOIN named USING (product_id)),
single AS (SELECT category, count(*) AS n FROM held GROUP BY 1),
total AS (SELECT count(DISTINCT order_id) AS total FROM held),
pairs AS (
  SELECT a.category AS if_category, b.category AS then_category, count(*) AS n_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.category <> b.category GROUP BY 1, 2
)
SELECT if_category, then_category, n_orders, n_orders / total AS support, n_orders / i.n AS confidence, (n_orders / i.n) / (t.n / total) AS lift
FROM pairs JOIN single i ON i.category = if_category JOIN single t ON t.category = then_category CROSS JOIN total
