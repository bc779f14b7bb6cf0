WITH lines AS (
  SELECT i.order_id, i.product_id, i.seller_id, o.order_purchase_timestamp AS purchased_at, i.price
  FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.order_status = 'delivered'
),
offers AS (SELECT product_id, purchased_at AS previous_at, min(price) AS previous_price FROM lines WHERE price IS NOT NULL AND purchased_at IS NOT NULL GROUP BY 1, 2)
SELECT l.*, previous_at, previous_price, (price - previous_price)::DECIMAL(18, 2) AS price_change
FROM lines l ASOF LEFT JOIN offers p ON l.product_id = p.product_id AND l.purchased_at > p.previous_at
