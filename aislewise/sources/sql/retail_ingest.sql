-- Status of every line of both files: orphan order, unknown product, or among equal lines
-- of one source exactly one 'ok' and the rest 'repeat'.
WITH tagged AS (
    SELECT 'prior' AS source, order_id, product_id, add_to_cart_order, reordered
    FROM order_products_prior
    UNION ALL
    SELECT 'train', order_id, product_id, add_to_cart_order, reordered
    FROM order_products_train
),
checked AS (
    SELECT t.*, o.order_id IS NOT NULL AS order_ok, p.product_id IS NOT NULL AS product_ok,
           ROW_NUMBER() OVER (PARTITION BY t.source, t.order_id, t.product_id,
                                           t.add_to_cart_order, t.reordered) AS copy_no
    FROM tagged t
    LEFT JOIN (SELECT order_id FROM shop_orders) o ON t.order_id = o.order_id
    LEFT JOIN (SELECT product_id FROM products) p ON t.product_id = p.product_id
)
SELECT source, order_id, product_id, add_to_cart_order, reordered,
       CASE WHEN NOT order_ok THEN 'orphan_order'
            WHEN NOT product_ok THEN 'unknown_product'
            WHEN copy_no = 1 THEN 'ok'
            ELSE 'repeat' END AS status
FROM checked
