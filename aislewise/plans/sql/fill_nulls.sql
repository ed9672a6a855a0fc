-- Latest-basket lines with a missing reordered flag replaced by 0.
SELECT order_id, product_id, add_to_cart_order, COALESCE(reordered, 0) AS reordered
FROM order_products_train
