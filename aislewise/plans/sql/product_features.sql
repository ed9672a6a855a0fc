-- Per product: history lines and the mean of its non-null reordered flags.
WITH history AS (
    SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.order_number
    FROM order_products_prior l
    JOIN shop_orders o ON l.order_id = o.order_id
)
SELECT product_id, COUNT(*) AS p_total_purchases, AVG(reordered) AS p_reorder_ratio
FROM history GROUP BY product_id
