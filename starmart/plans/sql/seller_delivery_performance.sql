WITH sold AS (SELECT DISTINCT order_id, seller_id FROM order_items),
delivered AS (SELECT * FROM shop_orders WHERE order_status = 'delivered')
SELECT seller_id,
       year(order_purchase_timestamp)::INT AS year,
       month(order_purchase_timestamp)::INT AS month,
       count(*) AS n_orders,
       100.0 * count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
           / nullif(count(*) FILTER (order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL), 0) AS pct_late,
       avg(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400.0) AS mean_days
FROM sold JOIN delivered USING (order_id)
GROUP BY ALL
