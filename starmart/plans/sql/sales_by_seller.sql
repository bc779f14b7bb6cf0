WITH lines AS (
    SELECT i.order_id, o.customer_id, i.product_id, i.seller_id,
           o.order_purchase_timestamp AS purchased_at, i.price, i.freight_value AS freight
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
)
SELECT l.seller_id, s.seller_state, count(*) AS n_lines, count(DISTINCT l.order_id) AS n_orders,
       CAST(sum(l.price) AS DECIMAL(18,2)) AS revenue, CAST(sum(l.freight) AS DECIMAL(18,2)) AS freight,
       CAST(CAST(CASE WHEN (count(l.price)) > 0 THEN sign(CAST((sum(l.price)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(l.price)) * 100 AS HUGEINT)) + (count(l.price))) // (2 * (count(l.price)))) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price
FROM lines l LEFT JOIN sellers s ON l.seller_id = s.seller_id
GROUP BY l.seller_id, s.seller_state
