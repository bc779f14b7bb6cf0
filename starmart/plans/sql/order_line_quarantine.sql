SELECT * FROM (
    SELECT i.*, CASE
        WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'unknown_order'
        WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) THEN 'unknown_product'
        WHEN i.price IS NULL THEN 'missing_price' END AS reason
    FROM order_items i)
WHERE reason IS NOT NULL
