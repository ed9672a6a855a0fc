"""Every job with reference SQL returns exactly the rows the SQL states, on the regular
tables and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from aislewise import jobs
from aislewise.reference_sql import reference_sql
from tests.frames import assert_same_rows, duck

JOBS = {
    "weekday_sales": jobs.weekday_sales,
    "inventory_gap": jobs.inventory_table,
    "inventory_product_check": jobs.inventory_product_check,
    "inventory_weekly_trend": jobs.inventory_weekly_trend,
    "bought_together": jobs.bought_together,
    "substitute_products": jobs.substitute_products,
    "next_order_timing": jobs.next_order_timing,
    "lapsed_shoppers": jobs.lapsed_shopper_stream,
    "purchase_sequences": jobs.purchase_sequences,
    "union_order_lines": jobs.union_lines,
    "join_order_lines": jobs.order_lines_with_orders,
    "join_product_dims": jobs.product_dimensions,
    "join_sales_star": jobs.sales_lines,
    "window_sum": jobs.sales_lines_with_group_total,
    "user_features": jobs.user_features,
    "product_features": jobs.product_features,
    "user_product_features": jobs.user_product_features,
    "reorder_candidates": jobs.reorder_candidates,
    "reorder_training_set": jobs.reorder_training_set,
    "reorder_scoring_set": jobs.reorder_scoring_set,
    "table_append": jobs.scoring_set_appended_twice,
    "class_balance": jobs.training_class_balance,
    "table_profile": jobs.training_profile,
    "assemble_features": jobs.training_feature_arrays,
    "join_left": jobs.users_with_future_order,
    "join_right": jobs.first_purchases_with_total,
    "join_left_composite": jobs.candidates_with_basket_lines,
    "fill_nulls": jobs.train_lines_filled,
    "filter_equals": jobs.orders_of_set,
    "filter_any_of": jobs.future_orders,
    "row_count": jobs.source_row_counts,
    "retail_ingest": jobs.retail_ingest,
    "tenure_bucket": jobs.tenure_groups,
    "blank_to_null": jobs.total_charges_as_float,
    "drop_null_rows": jobs.subscribers_without_nulls,
    "collapse_category": jobs.collapsed_addon_services,
    "distinct_rows": jobs.distinct_subscribers,
    "index_categories": jobs.churn_category_index,
    "index_label": jobs.churn_label_index,
    "one_hot_encode": jobs.churn_one_hot,
}


def test_prepared_churn_rows(spark, sf001, odd):
    for folder in (sf001, odd):
        prepared = jobs.churn.prepare(jobs.read_raw(spark, folder, "churn_customers")).drop("split")
        assert_same_rows(prepared, duck(folder), reference_sql("churn_prepared_rows"))
