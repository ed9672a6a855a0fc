-- Every joined line with the sales total of its (weekday, department, product).
WITH lines AS (
    SELECT order_id, product_id, add_to_cart_order FROM order_products_prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order FROM order_products_train
),
star AS (
    SELECT l.order_id, l.product_id, l.add_to_cart_order, o.order_dow, d.department
    FROM lines l
    JOIN shop_orders o ON l.order_id = o.order_id
    JOIN products p ON l.product_id = p.product_id
    JOIN aisles a ON p.aisle_id = a.aisle_id
    JOIN departments d ON p.department_id = d.department_id
)
SELECT order_id, product_id, order_dow, department, add_to_cart_order,
       CAST(SUM(add_to_cart_order) OVER (PARTITION BY order_dow, department, product_id) AS DOUBLE)
           AS group_sales
FROM star
