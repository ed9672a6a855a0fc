-- Each shopper's future orders.
SELECT user_id, eval_set, order_id FROM shop_orders WHERE eval_set IN ('train', 'test')
