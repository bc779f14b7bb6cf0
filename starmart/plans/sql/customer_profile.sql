WITH lines AS (
    SELECT i.order_id, o.customer_id, i.product_id, i.seller_id,
           o.order_purchase_timestamp AS purchased_at, i.price, i.freight_value AS freight
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
),
profile AS (SELECT customer_id, count(*) AS n_lines, CAST(sum(price) AS DECIMAL(18,2)) AS revenue, CAST(CAST(CASE WHEN (count(price)) > 0 THEN sign(CAST((sum(price)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(price)) * 100 AS HUGEINT)) + (count(price))) // (2 * (count(price)))) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price FROM lines GROUP BY customer_id)
SELECT * FROM profile
