SELECT product_category_name, count(*) AS n_products FROM products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_names c WHERE c.product_category_name = p.product_category_name)
GROUP BY product_category_name
