SELECT order_status, count(*) AS n_rows FROM shop_orders GROUP BY order_status ORDER BY n_rows DESC, order_status ASC NULLS LAST
