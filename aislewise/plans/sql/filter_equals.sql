-- Orders of the 'train' evaluation set.
SELECT * FROM shop_orders WHERE eval_set = 'train'
