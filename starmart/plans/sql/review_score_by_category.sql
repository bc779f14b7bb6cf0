WITH named AS (
  SELECT p.product_id, coalesce(c.product_category_name_english, 'sin_categoria') AS category
  FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
),
lines AS (SELECT i.*, o.customer_id, o.order_purchase_timestamp AS purchased_at FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.order_status = 'delivered'),
reviews AS (SELECT DISTINCT * FROM order_reviews),
held AS (SELECT DISTINCT order_id, category FROM lines LEFT JOIN named USING (product_id))
SELECT category, count(*) AS n_reviews, avg(review_score) AS mean_score
FROM reviews JOIN held USING (order_id)
GROUP BY category
