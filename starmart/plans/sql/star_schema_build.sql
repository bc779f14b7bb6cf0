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
)
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS n_rows
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM products)
UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM sellers)
UNION ALL SELECT 'dim_time', (SELECT count(DISTINCT order_purchase_timestamp) FROM shop_orders)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM lines)
