SELECT o.order_id, li.n_lines, li.items_total, pa.paid, CAST(pa.paid - li.items_total AS DECIMAL(18,2)) AS gap
FROM shop_orders o
JOIN (SELECT order_id, count(*) AS n_lines, CAST(sum(price + freight_value) AS DECIMAL(18,2)) AS items_total
      FROM order_items GROUP BY order_id) li ON li.order_id = o.order_id
LEFT JOIN (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS paid FROM order_payments GROUP BY order_id) pa
       ON pa.order_id = o.order_id
WHERE o.order_status = 'delivered'
