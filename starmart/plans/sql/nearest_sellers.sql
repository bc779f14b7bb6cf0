WITH places AS (
  SELECT geolocation_zip_code_prefix AS postal_code, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng FROM geolocation GROUP BY 1
),
codes AS (SELECT DISTINCT postal_code, radians(lat) AS a, radians(lng) AS x FROM shop_customers JOIN places ON customer_zip_code_prefix = postal_code),
settled AS (SELECT seller_id, radians(lat) AS b, radians(lng) AS y FROM sellers JOIN places ON seller_zip_code_prefix = postal_code),
measured AS (
  SELECT postal_code, seller_id, 2 * 6371 * asin(sqrt(least(1.0, pow(sin((b - a) / 2), 2) + cos(a) * cos(b) * pow(sin((y - x) / 2), 2)))) AS km
  FROM codes CROSS JOIN settled
)
SELECT postal_code, row_number() OVER (PARTITION BY postal_code ORDER BY km, seller_id)::INT AS rank, seller_id, km
FROM measured QUALIFY rank <= 5
