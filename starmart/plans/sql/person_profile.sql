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
person AS (
    SELECT d.person_id, count(DISTINCT l.customer_id) AS n_customer_ids, count(DISTINCT l.order_id) AS n_orders, count(*) AS n_lines, CAST(sum(price) AS DECIMAL(18,2)) AS revenue, CAST(CAST(CASE WHEN (count(price)) > 0 THEN sign(CAST((sum(price)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(price)) * 100 AS HUGEINT)) + (count(price))) // (2 * (count(price)))) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price
    FROM lines l LEFT JOIN dim_customer d ON l.customer_id = d.customer_id
    GROUP BY d.person_id
)
SELECT * FROM person
