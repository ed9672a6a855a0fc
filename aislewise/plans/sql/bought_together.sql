WITH baskets AS (
    SELECT order_id, product_id FROM order_products_prior
    UNION
    SELECT order_id, product_id FROM order_products_train
),
total AS (SELECT COUNT(DISTINCT order_id) AS n FROM baskets),
single AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS baskets_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT q.product_id, q.other_product_id, p.product_name, o.product_name AS other_product_name, q.baskets_together,
       q.baskets_together / s.n AS confidence, (q.baskets_together / s.n) / (r.n / total.n) AS lift
FROM pairs q
CROSS JOIN total
JOIN single s ON s.product_id = q.product_id
JOIN single r ON r.product_id = q.other_product_id
LEFT JOIN products p ON p.product_id = q.product_id
LEFT JOIN products o ON o.product_id = q.other_product_id
WHERE q.baskets_together * 1000 >= total.n
