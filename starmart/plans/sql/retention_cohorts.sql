WITH named AS (
  SELECT p.product_id, coalesce(c.product_category_name_english, 'sin_categoria') AS category
  FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
),
lines AS (SELECT i.*, o.customer_id, o.order_purchase_timestamp AS purchased_at FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.order_status = 'delivered'), people AS (
  SELECT customer_id, customer_unique_id AS person_id, customer_zip_code_prefix AS postal_code, customer_city AS city, customer_state AS state
  FROM shop_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST, customer_zip_code_prefix NULLS LAST) = 1
),
bought AS (SELECT DISTINCT person_id, date_trunc('month', purchased_at) AS m FROM lines JOIN people USING (customer_id) WHERE purchased_at IS NOT NULL),
first AS (SELECT person_id, min(m) AS cohort FROM bought GROUP BY 1),
size AS (SELECT cohort, count(*) AS people FROM first GROUP BY 1)
SELECT year(cohort)::INT AS cohort_year, month(cohort)::INT AS cohort_month, date_diff('month', cohort, m)::INT AS months_since,
       count(*) AS n_persons, 100.0 * count(*) / any_value(people) AS pct_of_cohort
FROM bought JOIN first USING (person_id) JOIN size USING (cohort)
GROUP BY cohort, m
