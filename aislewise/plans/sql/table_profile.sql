-- Per-column profile of the training set.
WITH history AS (
    SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.order_number
    FROM order_products_prior l
    JOIN shop_orders o ON l.order_id = o.order_id
),
pairs AS (
    SELECT user_id, product_id, COUNT(*) AS n_lines, MIN(order_number) AS first_order_number
    FROM history GROUP BY user_id, product_id
),
users AS (
    SELECT user_id, MAX(order_number) AS u_total_orders, MAX(reordered) AS u_reordered_ratio
    FROM history GROUP BY user_id
),
products_seen AS (
    SELECT product_id, COUNT(*) AS p_total_purchases, AVG(reordered) AS p_reorder_ratio
    FROM history GROUP BY product_id
),
future AS (
    SELECT user_id, eval_set, order_id FROM shop_orders WHERE eval_set IN ('train', 'test')
),
candidates AS (
    SELECT p.user_id, p.product_id,
           p.n_lines AS uxp_total_bought,
           p.n_lines AS Times_Bought_N,
           u.u_total_orders AS total_orders,
           p.first_order_number,
           CAST(u.u_total_orders - p.first_order_number + 1 AS INTEGER) AS Order_Range_D,
           CAST(p.n_lines AS DOUBLE) / (u.u_total_orders - p.first_order_number + 1) AS uxp_reorder_ratio,
           u.u_total_orders,
           CAST(u.u_reordered_ratio AS INTEGER) AS u_reordered_ratio,
           s.p_total_purchases,
           s.p_reorder_ratio,
           f.eval_set,
           f.order_id
    FROM pairs p
    JOIN users u ON p.user_id = u.user_id
    JOIN products_seen s ON p.product_id = s.product_id
    LEFT JOIN future f ON p.user_id = f.user_id
),
training AS (
    SELECT c.user_id, c.product_id, uxp_total_bought, Times_Bought_N, total_orders, first_order_number, Order_Range_D,
       uxp_reorder_ratio, u_total_orders, u_reordered_ratio, p_total_purchases, p_reorder_ratio,
           CAST(CASE WHEN EXISTS (
               SELECT 1 FROM order_products_train t
               WHERE t.order_id = c.order_id AND t.product_id = c.product_id AND t.reordered = 1
           ) THEN 1 ELSE 0 END AS INTEGER) AS reordered
    FROM candidates c
    WHERE c.eval_set = 'train'
)
SELECT 'user_id' AS column_name, COUNT(user_id) AS n_values, COUNT(*) - COUNT(user_id) AS n_nulls,
       AVG(CAST(user_id AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(user_id AS DOUBLE)) AS stddev,
       MIN(CAST(user_id AS DOUBLE)) AS min, MAX(CAST(user_id AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'product_id' AS column_name, COUNT(product_id) AS n_values, COUNT(*) - COUNT(product_id) AS n_nulls,
       AVG(CAST(product_id AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(product_id AS DOUBLE)) AS stddev,
       MIN(CAST(product_id AS DOUBLE)) AS min, MAX(CAST(product_id AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'uxp_total_bought' AS column_name, COUNT(uxp_total_bought) AS n_values, COUNT(*) - COUNT(uxp_total_bought) AS n_nulls,
       AVG(CAST(uxp_total_bought AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(uxp_total_bought AS DOUBLE)) AS stddev,
       MIN(CAST(uxp_total_bought AS DOUBLE)) AS min, MAX(CAST(uxp_total_bought AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'Times_Bought_N' AS column_name, COUNT(Times_Bought_N) AS n_values, COUNT(*) - COUNT(Times_Bought_N) AS n_nulls,
       AVG(CAST(Times_Bought_N AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(Times_Bought_N AS DOUBLE)) AS stddev,
       MIN(CAST(Times_Bought_N AS DOUBLE)) AS min, MAX(CAST(Times_Bought_N AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'total_orders' AS column_name, COUNT(total_orders) AS n_values, COUNT(*) - COUNT(total_orders) AS n_nulls,
       AVG(CAST(total_orders AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(total_orders AS DOUBLE)) AS stddev,
       MIN(CAST(total_orders AS DOUBLE)) AS min, MAX(CAST(total_orders AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'first_order_number' AS column_name, COUNT(first_order_number) AS n_values, COUNT(*) - COUNT(first_order_number) AS n_nulls,
       AVG(CAST(first_order_number AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(first_order_number AS DOUBLE)) AS stddev,
       MIN(CAST(first_order_number AS DOUBLE)) AS min, MAX(CAST(first_order_number AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'Order_Range_D' AS column_name, COUNT(Order_Range_D) AS n_values, COUNT(*) - COUNT(Order_Range_D) AS n_nulls,
       AVG(CAST(Order_Range_D AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(Order_Range_D AS DOUBLE)) AS stddev,
       MIN(CAST(Order_Range_D AS DOUBLE)) AS min, MAX(CAST(Order_Range_D AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'uxp_reorder_ratio' AS column_name, COUNT(uxp_reorder_ratio) AS n_values, COUNT(*) - COUNT(uxp_reorder_ratio) AS n_nulls,
       AVG(CAST(uxp_reorder_ratio AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(uxp_reorder_ratio AS DOUBLE)) AS stddev,
       MIN(CAST(uxp_reorder_ratio AS DOUBLE)) AS min, MAX(CAST(uxp_reorder_ratio AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'u_total_orders' AS column_name, COUNT(u_total_orders) AS n_values, COUNT(*) - COUNT(u_total_orders) AS n_nulls,
       AVG(CAST(u_total_orders AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(u_total_orders AS DOUBLE)) AS stddev,
       MIN(CAST(u_total_orders AS DOUBLE)) AS min, MAX(CAST(u_total_orders AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'u_reordered_ratio' AS column_name, COUNT(u_reordered_ratio) AS n_values, COUNT(*) - COUNT(u_reordered_ratio) AS n_nulls,
       AVG(CAST(u_reordered_ratio AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(u_reordered_ratio AS DOUBLE)) AS stddev,
       MIN(CAST(u_reordered_ratio AS DOUBLE)) AS min, MAX(CAST(u_reordered_ratio AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'p_total_purchases' AS column_name, COUNT(p_total_purchases) AS n_values, COUNT(*) - COUNT(p_total_purchases) AS n_nulls,
       AVG(CAST(p_total_purchases AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(p_total_purchases AS DOUBLE)) AS stddev,
       MIN(CAST(p_total_purchases AS DOUBLE)) AS min, MAX(CAST(p_total_purchases AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'p_reorder_ratio' AS column_name, COUNT(p_reorder_ratio) AS n_values, COUNT(*) - COUNT(p_reorder_ratio) AS n_nulls,
       AVG(CAST(p_reorder_ratio AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(p_reorder_ratio AS DOUBLE)) AS stddev,
       MIN(CAST(p_reorder_ratio AS DOUBLE)) AS min, MAX(CAST(p_reorder_ratio AS DOUBLE)) AS max FROM training
UNION ALL
SELECT 'reordered' AS column_name, COUNT(reordered) AS n_values, COUNT(*) - COUNT(reordered) AS n_nulls,
       AVG(CAST(reordered AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(reordered AS DOUBLE)) AS stddev,
       MIN(CAST(reordered AS DOUBLE)) AS min, MAX(CAST(reordered AS DOUBLE)) AS max FROM training
