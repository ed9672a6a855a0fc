WITH days AS (
    SELECT DISTINCT o.user_id, d.order_date FROM order_dates d JOIN shop_orders o USING (order_id)
    WHERE d.order_date IS NOT NULL
),
gaps AS (
    SELECT user_id, order_date AS last_order_date,
           LEAD(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS returned_on,
           (SELECT MAX(order_date) FROM days) AS latest
    FROM days
)
SELECT user_id, last_order_date, last_order_date + 31 AS lapsed_on, returned_on
FROM gaps WHERE COALESCE(returned_on, latest) - last_order_date > 30
