WITH lines AS (
    SELECT i.order_id, o.customer_id, i.product_id, i.seller_id,
           o.order_purchase_timestamp AS purchased_at, i.price, i.freight_value AS freight
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
),
rollup AS (
    SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS order_paid,
           max(payment_installments) AS installments
    FROM order_payments GROUP BY order_id
),
fact AS (
    SELECT l.order_id, l.customer_id, l.product_id, l.seller_id, l.purchased_at, l.price, l.freight,
           r.order_paid, r.installments, 'delivered' AS status,
           CAST(l.price + l.freight AS DECIMAL(18,2)) AS line_total
    FROM lines l LEFT JOIN rollup r ON l.order_id = r.order_id
),
dim_product AS (
    SELECT p.product_id, coalesce(c.product_category_name_english, 'sin_categoria') AS category,
           p.product_weight_g AS weight_g, p.product_length_cm AS length_cm,
           p.product_height_cm AS height_cm, p.product_width_cm AS width_cm
    FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
),
dim_customer AS (
    SELECT customer_id, customer_unique_id AS person_id, customer_city AS city,
           customer_state AS state, customer_zip_code_prefix AS postal_code
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY customer_unique_id ASC NULLS LAST, customer_city ASC NULLS LAST,
                     customer_state ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST) AS rn
        FROM shop_customers)
    WHERE rn = 1
)
SELECT f.order_id, f.customer_id, f.product_id, f.seller_id, f.purchased_at, f.price, f.freight, f.line_total,
       p.category, c.person_id, c.city AS customer_city, c.state AS customer_state, s.seller_state,
       CAST(year(f.purchased_at) AS INTEGER) AS year, CAST(month(f.purchased_at) AS INTEGER) AS month,
       CAST(quarter(f.purchased_at) AS INTEGER) AS quarter, CASE WHEN dayofweek(f.purchased_at) IN (0, 6) THEN 'Fin de semana' WHEN f.purchased_at IS NOT NULL THEN 'Día hábil' END AS day_type
FROM fact f
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN sellers s ON f.seller_id = s.seller_id
