WITH people AS (
  SELECT customer_id, customer_unique_id AS person_id, customer_zip_code_prefix AS postal_code, customer_city AS city, customer_state AS state
  FROM shop_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST, customer_zip_code_prefix NULLS LAST) = 1
),
placed AS (SELECT *, order_purchase_timestamp AS bought FROM shop_orders JOIN people USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
marked AS (
  SELECT *, (row_number() OVER w = 1 OR postal_code IS DISTINCT FROM lag(postal_code) OVER w)::INT AS moved
  FROM placed WINDOW w AS (PARTITION BY person_id ORDER BY bought, order_id)
),
numbered AS (SELECT *, sum(moved) OVER (PARTITION BY person_id ORDER BY bought, order_id)::INT AS version FROM marked)
SELECT person_id, version, first(postal_code ORDER BY bought, order_id) AS postal_code,
       first(city ORDER BY bought, order_id) AS city, first(state ORDER BY bought, order_id) AS state,
       min(bought) AS valid_from, lead(min(bought)) OVER (PARTITION BY person_id ORDER BY version) AS valid_to, count(*) AS n_orders
FROM numbered GROUP BY person_id, version
