SELECT order_status, count(*) AS n_rows FROM shop_orders GROUP BY order_status
