-- Per shopper: highest order number and highest reordered flag in the history.
WITH history AS (
    SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.order_number
    FROM order_products_prior l
    JOIN shop_orders o ON l.order_id = o.order_id
)
SELECT user_id, MAX(order_number) AS u_total_orders, CAST(MAX(reordered) AS INTEGER) AS u_reordered_ratio
FROM history GROUP BY user_id
