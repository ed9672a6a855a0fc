-- Every shopper with history and each of their future orders, if any.
WITH history AS (
    SELECT l.order_id, l.product_id, l.reordered, o.user_id, o.order_number
    FROM order_products_prior l
    JOIN shop_orders o ON l.order_id = o.order_id
)
SELECT u.user_id, f.eval_set, f.order_id
FROM (SELECT DISTINCT user_id FROM history) u
LEFT JOIN (SELECT user_id, eval_set, order_id FROM shop_orders WHERE eval_set IN ('train', 'test')) f
  ON u.user_id = f.user_id
