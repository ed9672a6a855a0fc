-- Each product's weekday sales figure, its mean over the product's weekdays and the
-- rounded gap between them (+ 0.0 turns a negative zero into zero).
WITH lines AS (
    SELECT order_id, product_id, add_to_cart_order FROM order_products_prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order FROM order_products_train
),
dims AS (
    SELECT p.product_id, p.aisle_id, a.aisle, d.department
    FROM products p
    JOIN aisles a ON p.aisle_id = a.aisle_id
    JOIN departments d ON p.department_id = d.department_id
),
sales AS (
    SELECT CAST(SUM(l.add_to_cart_order) AS DOUBLE) AS sales_per_dow_per_departmentproduct,
           dims.department, l.product_id, dims.aisle, dims.aisle_id, o.order_dow
    FROM lines l
    JOIN shop_orders o ON l.order_id = o.order_id
    JOIN dims ON l.product_id = dims.product_id
    GROUP BY o.order_dow, dims.department, l.product_id, dims.aisle, dims.aisle_id
)
SELECT sales_per_dow_per_departmentproduct, department, product_id, aisle, aisle_id, order_dow,
       AVG(sales_per_dow_per_departmentproduct) OVER (PARTITION BY product_id) AS avg_sales,
       ROUND(AVG(sales_per_dow_per_departmentproduct) OVER (PARTITION BY product_id)
             - sales_per_dow_per_departmentproduct) + 0.0 AS inventory
FROM sales
