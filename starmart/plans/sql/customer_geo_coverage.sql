WITH places AS (
  SELECT geolocation_zip_code_prefix AS postal_code, count(*) AS n_points, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
  FROM geolocation GROUP BY 1
),
codes AS (
  SELECT DISTINCT 'customer' AS party, customer_zip_code_prefix AS postal_code FROM shop_customers
  UNION ALL
  SELECT DISTINCT 'seller', seller_zip_code_prefix FROM sellers
)
SELECT party, postal_code, coalesce(n_points, 0) AS n_points, lat, lng,
       100.0 * count(n_points) OVER (PARTITION BY party) / count(*) OVER (PARTITION BY party) AS pct_covered
FROM codes LEFT JOIN places USING (postal_code)
