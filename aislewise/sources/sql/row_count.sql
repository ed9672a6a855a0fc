-- Stored row count of each raw table.
SELECT 'aisles' AS table_name, COUNT(*) AS n_rows FROM aisles
UNION ALL SELECT 'departments', COUNT(*) FROM departments
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_products_prior', COUNT(*) FROM order_products_prior
UNION ALL SELECT 'order_products_train', COUNT(*) FROM order_products_train
UNION ALL SELECT 'churn_customers', COUNT(*) FROM churn_customers
UNION ALL SELECT 'churn_new_customers', COUNT(*) FROM churn_new_customers
