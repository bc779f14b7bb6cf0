SELECT 'order_items.order_id->shop_orders.order_id' AS relation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = c.order_id)) AS BIGINT) AS n_orphans
FROM order_items c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'order_items.product_id->products.product_id' AS relation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = c.product_id)) AS BIGINT) AS n_orphans
FROM order_items c WHERE c.product_id IS NOT NULL
UNION ALL
SELECT 'order_items.seller_id->sellers.seller_id' AS relation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sellers x WHERE x.seller_id = c.seller_id)) AS BIGINT) AS n_orphans
FROM order_items c WHERE c.seller_id IS NOT NULL
UNION ALL
SELECT 'shop_orders.customer_id->shop_customers.customer_id' AS relation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_customers x WHERE x.customer_id = c.customer_id)) AS BIGINT) AS n_orphans
FROM shop_orders c WHERE c.customer_id IS NOT NULL
UNION ALL
SELECT 'order_payments.order_id->shop_orders.order_id' AS relation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = c.order_id)) AS BIGINT) AS n_orphans
FROM order_payments c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'order_reviews.order_id->shop_orders.order_id' AS relation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.order_id = c.order_id)) AS BIGINT) AS n_orphans
FROM order_reviews c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'products.product_category_name->category_names.product_category_name' AS relation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM category_names x WHERE x.product_category_name = c.product_category_name)) AS BIGINT) AS n_orphans
FROM products c WHERE c.product_category_name IS NOT NULL
