-- Each first purchase of a product, right-joined to the shopper's total order count.
WITH history AS (
    SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.order_number
    FROM order_products_prior l
    JOIN shop_orders o ON l.order_id = o.order_id
)
SELECT f.user_id, f.product_id, f.first_order_number, t.total_orders
FROM (SELECT user_id, MAX(order_number) AS total_orders FROM history GROUP BY user_id) t
RIGHT JOIN (SELECT user_id, product_id, MIN(order_number) AS first_order_number
            FROM history GROUP BY user_id, product_id) f
  ON t.user_id = f.user_id
