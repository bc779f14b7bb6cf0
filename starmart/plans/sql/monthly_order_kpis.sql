WITH lines AS (
    SELECT i.order_id, o.customer_id, i.product_id, i.seller_id,
           o.order_purchase_timestamp AS purchased_at, i.price, i.freight_value AS freight
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
)
SELECT CAST(year(purchased_at) AS INTEGER) AS year, CAST(month(purchased_at) AS INTEGER) AS month,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       CAST(sum(price) AS DECIMAL(18,2)) AS revenue, CAST(CAST(CASE WHEN (count(DISTINCT order_id)) > 0 THEN sign(CAST((sum(price)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(price)) * 100 AS HUGEINT)) + (count(DISTINCT order_id))) // (2 * (count(DISTINCT order_id)))) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value
FROM lines GROUP BY 1, 2
