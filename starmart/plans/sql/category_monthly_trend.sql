WITH lines AS (
    SELECT i.order_id, o.customer_id, i.product_id, i.seller_id,
           o.order_purchase_timestamp AS purchased_at, i.price, i.freight_value AS freight
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
),
dim_product AS (
    SELECT p.product_id, coalesce(c.product_category_name_english, 'sin_categoria') AS category,
           p.product_weight_g AS weight_g, p.product_length_cm AS length_cm,
           p.product_height_cm AS height_cm, p.product_width_cm AS width_cm
    FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
)
SELECT d.category, CAST(year(l.purchased_at) AS INTEGER) AS year, CAST(month(l.purchased_at) AS INTEGER) AS month, count(*) AS n_lines, CAST(sum(price) AS DECIMAL(18,2)) AS revenue, CAST(CAST(CASE WHEN (count(price)) > 0 THEN sign(CAST((sum(price)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(price)) * 100 AS HUGEINT)) + (count(price))) // (2 * (count(price)))) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price
FROM lines l LEFT JOIN dim_product d ON l.product_id = d.product_id GROUP BY 1, 2, 3
