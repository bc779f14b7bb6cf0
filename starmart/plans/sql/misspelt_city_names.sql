WITH named AS (
  SELECT customer_state AS state, customer_city AS city FROM shop_customers
  UNION ALL SELECT seller_state, seller_city FROM sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation
),
names AS (SELECT state, strip_accents(trim(regexp_replace(lower(city), '\s+', ' ', 'g'))) AS name, count(*) AS n FROM named WHERE city IS NOT NULL GROUP BY ALL)
SELECT r.state, r.name AS rare_name, c.name AS common_name, r.n AS n_rare, c.n AS n_common
FROM names r JOIN names c ON r.state IS NOT DISTINCT FROM c.state AND levenshtein(r.name, c.name) = 1 AND (r.n < c.n OR (r.n = c.n AND r.name > c.name))
