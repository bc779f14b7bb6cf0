WITH lines AS (
  SELECT i.seller_id, o.order_purchase_timestamp::DATE AS day, i.price
  FROM order_items i JOIN shop_orders o USING (order_id)
  WHERE o.order_status = 'delivered' AND i.price IS NOT NULL AND o.order_purchase_timestamp <> TIMESTAMP '1970-01-01 00:00:00'
),
calendar AS (SELECT unnest(generate_series((SELECT min(day) FROM lines), (SELECT max(day) FROM lines), INTERVAL 1 DAY))::DATE AS day),
daily AS (
  SELECT s.seller_id, c.day, coalesce(sum(l.price), 0)::DOUBLE AS revenue
  FROM (SELECT DISTINCT seller_id FROM lines) s CROSS JOIN calendar c LEFT JOIN lines l ON l.seller_id = s.seller_id AND l.day = c.day
  GROUP BY ALL
),
sides AS (
  SELECT seller_id, day, sum(revenue) OVER earlier AS s1, count(*) OVER earlier AS n1, sum(revenue) OVER whole - s1 AS s2, count(*) OVER whole - n1 AS n2,
         sum(revenue * revenue) OVER whole AS squares
  FROM daily
  WINDOW earlier AS (PARTITION BY seller_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), whole AS (PARTITION BY seller_id)
)
SELECT seller_id, day AS break_day, s1 / n1 AS mean_before, s2 / n2 AS mean_after,
       (s1 * s1 / n1 + s2 * s2 / n2 - pow(s1 + s2, 2) / (n1 + n2)) / (squares - pow(s1 + s2, 2) / (n1 + n2)) AS strength
FROM sides WHERE n1 > 0 AND squares - pow(s1 + s2, 2) / (n1 + n2) > 1e-9 * squares
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY round(s1 * s1 / n1 + s2 * s2 / n2, 6) DESC, day) = 1
