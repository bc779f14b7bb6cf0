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
)
SELECT * FROM fact
