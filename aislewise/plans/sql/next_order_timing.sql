WITH dates AS (SELECT DISTINCT order_id, order_date FROM order_dates WHERE order_date IS NOT NULL),
last_orders AS (
    SELECT order_id, order_number FROM shop_orders
    QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1
),
gaps AS (
    SELECT order_number - 1 AS after_order, LEAST(days_since_prior_order, 30)::INTEGER AS day,
           days_since_prior_order < 30 AS ended
    FROM shop_orders WHERE order_number > 1 AND days_since_prior_order IS NOT NULL
    UNION ALL
    SELECT o.order_number, LEAST((SELECT MAX(order_date) FROM order_dates) - d.order_date, 30)::INTEGER, FALSE
    FROM last_orders o JOIN dates d USING (order_id)
),
grid AS (SELECT DISTINCT after_order, UNNEST(RANGE(30))::INTEGER AS day FROM gaps),
counted AS (
    SELECT r.after_order, r.day, COUNT(*) FILTER (g.day >= r.day) AS at_risk,
           COUNT(*) FILTER (g.day = r.day AND g.ended) AS ordered
    FROM grid r JOIN gaps g USING (after_order)
    GROUP BY ALL
)
SELECT after_order, day, at_risk, ordered,
       PRODUCT(1 - ordered / at_risk) OVER (PARTITION BY after_order ORDER BY day) AS still_waiting
FROM counted WHERE at_risk > 0
