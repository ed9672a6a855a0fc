-- Every line of both files, repeats kept.
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_train
