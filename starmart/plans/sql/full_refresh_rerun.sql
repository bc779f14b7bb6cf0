WITH lines AS (
    SELECT i.order_id, o.customer_id, i.product_id, i.seller_id,
           o.order_purchase_timestamp AS purchased_at, i.price, i.freight_value AS freight
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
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
),
dim_product AS (
    SELECT p.product_id, coalesce(c.product_category_name_english, 'sin_categoria') AS category,
           p.product_weight_g AS weight_g, p.product_length_cm AS length_cm,
           p.product_height_cm AS height_cm, p.product_width_cm AS width_cm
    FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
),
catrev AS (
    SELECT d.category, count(*) AS n_lines, CAST(sum(price) AS DECIMAL(18,2)) AS revenue, CAST(CAST(CASE WHEN (count(price)) > 0 THEN sign(CAST((sum(price)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(price)) * 100 AS HUGEINT)) + (count(price))) // (2 * (count(price)))) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price
    FROM lines l LEFT JOIN dim_product d ON l.product_id = d.product_id
    GROUP BY d.category
)
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS n_rows
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM products)
UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM sellers)
UNION ALL SELECT 'dim_time', (SELECT count(DISTINCT order_purchase_timestamp) FROM shop_orders)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM lines)
UNION ALL SELECT 'top_categories', (SELECT least(count(*), 10) FROM catrev)
UNION ALL SELECT 'monthly_trend', (SELECT count(*) FROM (SELECT DISTINCT year(purchased_at), month(purchased_at) FROM lines))
