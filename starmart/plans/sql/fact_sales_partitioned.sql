WITH lines AS (
    SELECT i.order_id, o.customer_id, i.product_id, i.seller_id,
           o.order_purchase_timestamp AS purchased_at, i.price, i.freight_value AS freight
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
)
SELECT CAST(year(purchased_at) AS INTEGER) AS year, CAST(month(purchased_at) AS INTEGER) AS month,
       count(*) AS n_rows FROM lines GROUP BY 1, 2
