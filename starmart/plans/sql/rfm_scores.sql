WITH named AS (
  SELECT p.product_id, coalesce(c.product_category_name_english, 'sin_categoria') AS category
  FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
),
lines AS (SELECT i.*, o.customer_id, o.order_purchase_timestamp AS purchased_at FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.order_status = 'delivered'), people AS (
  SELECT customer_id, customer_unique_id AS person_id, customer_zip_code_prefix AS postal_code, customer_city AS city, customer_state AS state
  FROM shop_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST, customer_zip_code_prefix NULLS LAST) = 1
),
bought AS (SELECT person_id, order_id, price, purchased_at FROM lines JOIN people USING (customer_id) WHERE person_id IS NOT NULL),
measured AS (
  SELECT person_id,
         ((SELECT max(purchased_at)::DATE FROM lines) - max(purchased_at)::DATE)::INT AS recency_days,
         count(DISTINCT order_id) AS frequency,
         sum(price)::DECIMAL(18, 2) AS monetary
  FROM bought GROUP BY 1
)
SELECT *,
       CASE WHEN recency_days IS NOT NULL THEN 1 + 5 * (rank() OVER (PARTITION BY recency_days IS NULL ORDER BY recency_days DESC) - 1) // count(*) OVER (PARTITION BY recency_days IS NULL) END::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       CASE WHEN monetary IS NOT NULL THEN 1 + 5 * (rank() OVER (PARTITION BY monetary IS NULL ORDER BY monetary) - 1) // count(*) OVER (PARTITION BY monetary IS NULL) END::INT AS m_score
FROM measured
