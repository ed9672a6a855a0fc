-- Per (shopper, product): purchases, first purchase, orders since then and the rate.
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
    SELECT user_id, MAX(order_number) AS total_orders FROM history GROUP BY user_id
)
SELECT p.user_id, p.product_id, p.n_lines AS uxp_total_bought, p.n_lines AS Times_Bought_N,
       u.total_orders, p.first_order_number,
       CAST(u.total_orders - p.first_order_number + 1 AS INTEGER) AS Order_Range_D,
       CAST(p.n_lines AS DOUBLE) / (u.total_orders - p.first_order_number + 1) AS uxp_reorder_ratio
FROM pairs p JOIN users u ON p.user_id = u.user_id
