WITH lines AS (
    SELECT order_id, product_id, add_to_cart_order FROM order_products_prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order FROM order_products_train
),
dates AS (
    SELECT DISTINCT order_id, order_date FROM order_dates WHERE order_date IS NOT NULL
),
weekly AS (
    SELECT l.product_id, o.order_dow,
           CAST(t.order_date - CAST(dayofweek(t.order_date) AS INTEGER) AS DATE) AS week_start,
           d.department, a.aisle, CAST(SUM(l.add_to_cart_order) AS DOUBLE) AS weekly_sales
    FROM lines l
    JOIN shop_orders o ON o.order_id = l.order_id
    JOIN dates t ON t.order_id = l.order_id
    JOIN products p ON p.product_id = l.product_id
    JOIN aisles a ON a.aisle_id = p.aisle_id
    JOIN departments d ON d.department_id = p.department_id
    GROUP BY ALL
)
SELECT w.product_id, w.order_dow, w.week_start, w.department, w.aisle, w.weekly_sales,
       w.weekly_sales - b.weekly_sales AS sales_change
FROM weekly w
LEFT JOIN weekly b ON b.product_id = w.product_id AND b.order_dow = w.order_dow AND b.week_start = w.week_start - 7
