WITH lines AS (
    SELECT i.order_id, o.customer_id, i.product_id, i.seller_id,
           o.order_purchase_timestamp AS purchased_at, i.price, i.freight_value AS freight
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
),
profile AS (SELECT customer_id, count(*) AS n_lines, CAST(sum(price) AS DECIMAL(18,2)) AS revenue, CAST(CAST(CASE WHEN (count(price)) > 0 THEN sign(CAST((sum(price)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(price)) * 100 AS HUGEINT)) + (count(price))) // (2 * (count(price)))) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price FROM lines GROUP BY customer_id),
features AS (
    SELECT customer_id AS k, CAST(n_lines AS DOUBLE) AS f_lines, CAST(revenue AS DOUBLE) AS f_revenue,
           CAST(avg_price AS DOUBLE) AS f_avg_price,
           CAST(n_lines AS HUGEINT) * 100 AS c_lines, CAST(revenue * 100 AS HUGEINT) AS c_revenue,
           CAST(avg_price * 100 AS HUGEINT) AS c_avg_price
    FROM profile WHERE revenue IS NOT NULL AND avg_price IS NOT NULL
),
moments AS (
    SELECT CAST(count(*) AS HUGEINT) AS n,
           sum(c_lines) AS s1_lines, sum(c_lines * c_lines) AS s2_lines,
           sum(c_revenue) AS s1_revenue, sum(c_revenue * c_revenue) AS s2_revenue,
           sum(c_avg_price) AS s1_avg_price, sum(c_avg_price * c_avg_price) AS s2_avg_price
    FROM features
),
pts AS (
    SELECT f.k, CASE WHEN m.n < 2 OR m.n * m.s2_lines - m.s1_lines * m.s1_lines <= 0 THEN 0.0 ELSE (CAST(f.c_lines AS DOUBLE) - CAST(m.s1_lines AS DOUBLE) / CAST(m.n AS DOUBLE)) / sqrt(CAST(m.n * m.s2_lines - m.s1_lines * m.s1_lines AS DOUBLE) / CAST(m.n * (m.n - 1) AS DOUBLE)) END AS z_lines, CASE WHEN m.n < 2 OR m.n * m.s2_revenue - m.s1_revenue * m.s1_revenue <= 0 THEN 0.0 ELSE (CAST(f.c_revenue AS DOUBLE) - CAST(m.s1_revenue AS DOUBLE) / CAST(m.n AS DOUBLE)) / sqrt(CAST(m.n * m.s2_revenue - m.s1_revenue * m.s1_revenue AS DOUBLE) / CAST(m.n * (m.n - 1) AS DOUBLE)) END AS z_revenue, CASE WHEN m.n < 2 OR m.n * m.s2_avg_price - m.s1_avg_price * m.s1_avg_price <= 0 THEN 0.0 ELSE (CAST(f.c_avg_price AS DOUBLE) - CAST(m.s1_avg_price AS DOUBLE) / CAST(m.n AS DOUBLE)) / sqrt(CAST(m.n * m.s2_avg_price - m.s1_avg_price * m.s1_avg_price AS DOUBLE) / CAST(m.n * (m.n - 1) AS DOUBLE)) END AS z_avg_price
    FROM features f, moments m
),
c0 AS (
    SELECT CASE WHEN z_revenue <= -0.5 THEN 0 WHEN z_revenue <= 0.5 THEN 1 ELSE 2 END AS seg,
           avg(z_lines) AS c1, avg(z_revenue) AS c2, avg(z_avg_price) AS c3
    FROM pts GROUP BY 1
),
a1 AS (
    SELECT k, z_lines, z_revenue, z_avg_price, seg FROM (
        SELECT p.*, c.seg, row_number() OVER (PARTITION BY p.k ORDER BY
            (p.z_lines - c.c1) * (p.z_lines - c.c1) + (p.z_revenue - c.c2) * (p.z_revenue - c.c2)
            + (p.z_avg_price - c.c3) * (p.z_avg_price - c.c3), c.seg) AS rn
        FROM pts p, c0 c)
    WHERE rn = 1
),
c1 AS (
    SELECT seg, round(avg(z_lines), 9) AS c1, round(avg(z_revenue), 9) AS c2, round(avg(z_avg_price), 9) AS c3
    FROM a1 GROUP BY seg
),
a2 AS (
    SELECT k, z_lines, z_revenue, z_avg_price, seg FROM (
        SELECT p.*, c.seg, row_number() OVER (PARTITION BY p.k ORDER BY
            (p.z_lines - c.c1) * (p.z_lines - c.c1) + (p.z_revenue - c.c2) * (p.z_revenue - c.c2)
            + (p.z_avg_price - c.c3) * (p.z_avg_price - c.c3), c.seg) AS rn
        FROM pts p, c1 c)
    WHERE rn = 1
),
c2 AS (
    SELECT seg, round(avg(z_lines), 9) AS c1, round(avg(z_revenue), 9) AS c2, round(avg(z_avg_price), 9) AS c3
    FROM a2 GROUP BY seg
),
a3 AS (
    SELECT k, z_lines, z_revenue, z_avg_price, seg FROM (
        SELECT p.*, c.seg, row_number() OVER (PARTITION BY p.k ORDER BY
            (p.z_lines - c.c1) * (p.z_lines - c.c1) + (p.z_revenue - c.c2) * (p.z_revenue - c.c2)
            + (p.z_avg_price - c.c3) * (p.z_avg_price - c.c3), c.seg) AS rn
        FROM pts p, c2 c)
    WHERE rn = 1
),
c3 AS (
    SELECT seg, round(avg(z_lines), 9) AS c1, round(avg(z_revenue), 9) AS c2, round(avg(z_avg_price), 9) AS c3
    FROM a3 GROUP BY seg
),
a4 AS (
    SELECT k, z_lines, z_revenue, z_avg_price, seg FROM (
        SELECT p.*, c.seg, row_number() OVER (PARTITION BY p.k ORDER BY
            (p.z_lines - c.c1) * (p.z_lines - c.c1) + (p.z_revenue - c.c2) * (p.z_revenue - c.c2)
            + (p.z_avg_price - c.c3) * (p.z_avg_price - c.c3), c.seg) AS rn
        FROM pts p, c3 c)
    WHERE rn = 1
),
c4 AS (
    SELECT seg, round(avg(z_lines), 9) AS c1, round(avg(z_revenue), 9) AS c2, round(avg(z_avg_price), 9) AS c3
    FROM a4 GROUP BY seg
),
a5 AS (
    SELECT k, z_lines, z_revenue, z_avg_price, seg FROM (
        SELECT p.*, c.seg, row_number() OVER (PARTITION BY p.k ORDER BY
            (p.z_lines - c.c1) * (p.z_lines - c.c1) + (p.z_revenue - c.c2) * (p.z_revenue - c.c2)
            + (p.z_avg_price - c.c3) * (p.z_avg_price - c.c3), c.seg) AS rn
        FROM pts p, c4 c)
    WHERE rn = 1
),
c5 AS (
    SELECT seg, round(avg(z_lines), 9) AS c1, round(avg(z_revenue), 9) AS c2, round(avg(z_avg_price), 9) AS c3
    FROM a5 GROUP BY seg
),
a6 AS (
    SELECT k, z_lines, z_revenue, z_avg_price, seg FROM (
        SELECT p.*, c.seg, row_number() OVER (PARTITION BY p.k ORDER BY
            (p.z_lines - c.c1) * (p.z_lines - c.c1) + (p.z_revenue - c.c2) * (p.z_revenue - c.c2)
            + (p.z_avg_price - c.c3) * (p.z_avg_price - c.c3), c.seg) AS rn
        FROM pts p, c5 c)
    WHERE rn = 1
)
SELECT a.k AS customer_id, CAST(a.seg AS INTEGER) AS segment, c.c1 AS c_lines, c.c2 AS c_revenue, c.c3 AS c_avg_price
FROM a6 a JOIN c5 c ON a.seg = c.seg
