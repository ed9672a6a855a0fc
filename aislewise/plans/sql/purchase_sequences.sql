WITH bought AS (
    SELECT DISTINCT o.user_id, o.order_number, l.product_id
    FROM (SELECT order_id, product_id FROM order_products_prior
          UNION ALL SELECT order_id, product_id FROM order_products_train) l
    JOIN shop_orders o ON o.order_id = l.order_id
),
shoppers AS (SELECT COUNT(DISTINCT user_id) AS total FROM bought),
often AS (
    SELECT product_id, COUNT(DISTINCT user_id) AS shoppers FROM bought GROUP BY ALL
    HAVING COUNT(DISTINCT user_id) / (SELECT total FROM shoppers) >= 0.2
),
few AS (SELECT * FROM bought WHERE product_id IN (SELECT product_id FROM often)),
pairs AS (
    SELECT a.product_id AS a, b.product_id AS b, COUNT(DISTINCT a.user_id) AS shoppers
    FROM few a JOIN few b ON a.user_id = b.user_id AND a.order_number < b.order_number AND a.product_id <> b.product_id
    GROUP BY ALL HAVING COUNT(DISTINCT a.user_id) / (SELECT total FROM shoppers) >= 0.2
),
triples AS (
    SELECT a.product_id AS a, b.product_id AS b, c.product_id AS c, COUNT(DISTINCT a.user_id) AS shoppers
    FROM few a
    JOIN few b ON a.user_id = b.user_id AND a.order_number < b.order_number AND a.product_id <> b.product_id
    JOIN few c ON b.user_id = c.user_id AND b.order_number < c.order_number
              AND c.product_id NOT IN (a.product_id, b.product_id)
    GROUP BY ALL HAVING COUNT(DISTINCT a.user_id) / (SELECT total FROM shoppers) >= 0.2
)
SELECT [p.a, p.b] AS products, p.shoppers, p.shoppers / o.shoppers AS confidence
FROM pairs p JOIN often o ON o.product_id = p.a
UNION ALL
SELECT [t.a, t.b, t.c], t.shoppers, t.shoppers / p.shoppers FROM triples t JOIN pairs p ON p.a = t.a AND p.b = t.b
