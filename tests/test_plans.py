"""Plan checks: no Python UDF or Cartesian product anywhere, and filters reach the scans."""

import os
import re

import pytest

from aislewise import jobs
from aislewise.operators import joins
from aislewise.plans import reorder

PLANNED = [
    jobs.weekday_sales, jobs.inventory_table, jobs.sales_lines_with_group_total,
    jobs.reorder_candidates, jobs.user_product_features, jobs.training_profile,
    jobs.training_feature_arrays, jobs.candidates_with_basket_lines, jobs.subscribers_without_nulls,
    jobs.churn_category_index, jobs.churn_one_hot,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_product_filter_reaches_the_line_scans(spark, sf001):
    plan = _plan(jobs.inventory_product_check(spark, sf001, product_id=36))
    assert plan.count("EqualTo(product_id,36)") >= 3


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.weekday_sales(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,add_to_cart_order:int>" in plan
    assert "ReadSchema: struct<order_id:bigint,order_dow:int>" in plan


def test_candidates_read_stored_pairs_instead_of_rejoining_history(spark, sf0001):
    plan = _plan(jobs.reorder_candidates(spark, sf0001))
    assert "order_products_prior" not in plan
    assert "reorder_pair_stats" in plan
    assert "TakeOrderedAndProject(limit=64" in plan


def test_weekday_sales_aggregates_before_joining_dimensions(spark, sf001):
    plan = _plan(jobs.weekday_sales(spark, sf001))
    dims_join = re.search(r"Join \[product_id#", plan).start()
    final_sum = plan.index("functions=[sum(")
    partial_sum = plan.index("functions=[partial_sum(")
    order_join = re.search(r"Join \[order_id#", plan).start()
    assert dims_join < final_sum < partial_sum < order_join


def test_skewed_lines_are_summed_or_salted_before_the_product_join(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        in_sql, star = _plan(jobs.weekday_sales_in_sql(spark, sf001)), _plan(jobs.sales_lines(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"Join \[product_id#", in_sql).start() < in_sql.index("functions=[sum(")
    assert re.search(r"SortMergeJoin \[product_id#\d+L?, _salt#", star)


def test_user_features_fold_lines_per_order_before_the_join(spark, sf0001):
    plan = _plan(jobs.user_features(spark, sf0001))
    assert re.search(r"Join \[order_id#", plan).start() < plan.index("keys=[order_id#")


def test_pairs_of_a_user_are_brought_together_once(spark):
    history = spark.createDataFrame([(1, 5, 1, 0), (1, 5, 2, 1), (1, 6, 2, None)],
                                    "user_id long, product_id long, order_number int, reordered int")
    orders = spark.createDataFrame([(1, "train", 9), (1, "test", 10)], "user_id long, eval_set string, order_id long")
    pairs = reorder.pairs_with_user(history, orders)
    dealt = [line for line in _plan(pairs).splitlines() if "Exchange hashpartitioning(" in line]
    assert sorted((r.product_id, r.n_lines, r.u_total_orders, r.u_reordered_ratio, r.order_id, r.once)
                  for r in pairs.collect()) == [(5, 2, 2, 1, 9, True), (5, 2, 2, 1, 10, False),
                                                (6, 1, 2, 1, 9, True), (6, 1, 2, 1, 10, False)]
    assert len(dealt) == 2 and all(re.search(r"hashpartitioning\(user_id#\d+L?, \d+\)", line) for line in dealt)


def test_tasks_of_the_reorder_steps_are_bounded_for_large_tables(spark, monkeypatch):
    prior = spark.range(600).selectExpr("id DIV 3 AS order_id", "id % 7 AS product_id", "CAST(id % 2 AS int) AS reordered")
    orders = spark.range(210).selectExpr(
        "id AS order_id", "id % 10 AS user_id", "IF(id < 200, 'prior', 'train') AS eval_set",
        "CAST(id DIV 10 + 1 AS int) AS order_number")
    latest = spark.range(30).selectExpr("200 + id DIV 3 AS order_id", "id % 7 AS product_id", "CAST(1 AS int) AS reordered")
    plans, tables = [], []
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for rows in (joins.ROWS_PER_TASK, 20):
            monkeypatch.setattr(joins, "ROWS_PER_TASK", rows)
            seen = []

            def stored(df, name):
                seen.append(_plan(df))
                return reorder.checkpointed(df)

            cands = reorder.candidates(reorder.purchase_history(prior, orders), orders, stored, 2, line_count=600)
            training = reorder.training_set(cands, latest)
            plans.append((seen[0], _plan(training)))
            tables.append(sorted(map(str, training.collect())))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert tables[0] == tables[1] and len(tables[0]) == 70
    pairs, training = plans[1]
    assert len(re.findall(r"hashpartitioning\(order_id#\d+L?, 30\)", pairs)) == 2  # 600 lines, 20 a task
    assert len(re.findall(r"hashpartitioning\(user_id#\d+L?, 30\)", pairs)) == 2
    assert len(re.findall(r"hashpartitioning\(order_id#\d+L?, product_id#\d+L?, 30\)", training)) == 2


def test_prediction_without_a_model_reads_the_history_once(spark, sf0001, store):
    jobs.reorder_predict(spark, sf0001, store)
    assert len([f for f in os.listdir(f"{store.root}/reorder_pair_stats") if not f.startswith((".", "_"))]) == 1
