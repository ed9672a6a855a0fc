-- Every line of both files with its weekday, aisle and department.
WITH lines AS (
    SELECT order_id, product_id, add_to_cart_order FROM order_products_prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order FROM order_products_train
)
SELECT l.order_id, l.product_id, l.add_to_cart_order, o.order_dow, p.aisle_id, a.aisle, d.department
FROM lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
JOIN aisles a ON p.aisle_id = a.aisle_id
JOIN departments d ON p.department_id = d.department_id
