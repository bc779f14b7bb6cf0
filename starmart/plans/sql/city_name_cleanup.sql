WITH named AS (
  SELECT customer_state AS state, customer_city AS city FROM shop_customers
  UNION ALL SELECT seller_state, seller_city FROM sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation
),
tidied AS (
  SELECT state, city, count(*) AS n_rows, trim(regexp_replace(lower(city), '\s+', ' ', 'g')) AS tidy, strip_accents(tidy) AS key
  FROM named WHERE city IS NOT NULL GROUP BY state, city
),
forms AS (SELECT state, key, tidy, sum(n_rows) AS n FROM tidied GROUP BY ALL),
best AS (SELECT state, key, tidy AS standard_city FROM forms QUALIFY row_number() OVER (PARTITION BY state, key ORDER BY n DESC, tidy) = 1)
SELECT t.state, city, n_rows, standard_city FROM tidied t JOIN best b ON t.state IS NOT DISTINCT FROM b.state AND t.key = b.key
