"""Jobs whose output is not fixed row for row: checked by laws, brute force or round trips."""

from pyspark.sql import functions as F

from aislewise import jobs
from aislewise.plans import churn, reorder
from aislewise.sources.tables import read_raw
from tests.frames import spark_rows


def test_churn_prepare_split_and_tables(spark, sf01, store):
    prepared = jobs.churn_prepare(spark, sf01, store)
    assert prepared.columns == churn.PREPARED_COLUMNS + ["split"]
    n = prepared.count()
    share = prepared.where(F.col("split") == "train").count() / n
    assert n >= 10000 and abs(share - 0.7) <= 0.02
    train, test = store.read("churn_training_data"), store.read("churn_test_data")
    assert train.count() + test.count() == n
    assert train.join(test, churn.PREPARED_COLUMNS, "inner").count() == 0
    again = churn.prepare(read_raw(spark, sf01, "churn_customers").repartition(11))
    assert spark_rows(again) == spark_rows(prepared)


def test_subscriber_split_is_within_bound_and_stable(spark, sf01):
    a = jobs.subscriber_split(spark, sf01)
    n = a.count()
    share = a.where(F.col("split") == "train").count() / n
    assert abs(share - 0.7) <= 3 * (0.21 / n) ** 0.5
    assert n == read_raw(spark, sf01, "churn_customers").count()
    assert spark_rows(a) == spark_rows(a.repartition(5))


def test_churn_workflow_scores_every_new_subscriber(spark, sf001, store):
    out = jobs.churn_workflow(spark, sf001, store)
    assert out.count() == read_raw(spark, sf001, "churn_new_customers").count()
    for table in ("churn_training_data", "churn_test_data", "churn_predictions_data", "churn_test_output"):
        assert store.exists(table)
    assert store.has_model("churn_model")
    rerun = jobs.churn_workflow(spark, sf001, store)
    assert spark_rows(rerun) == spark_rows(out)


def test_reorder_forecast_predicts_each_scoring_candidate_once(spark, sf001, store):
    out = jobs.reorder_forecast(spark, sf001, store)
    scoring = store.read("reorder_scoring_set")
    assert out.count() == scoring.count()
    assert out.join(scoring, reorder.KEY, "left_anti").count() == 0
    profile = store.read("reorder_training_profile")
    assert profile.count() == 13
    for table in ("reorder_training_set", "reorder_predictions", "reorder_metrics"):
        assert store.exists(table)


def test_cap_rows_job_returns_a_subset(spark, sf001):
    capped = jobs.capped_training_set(spark, sf001, n=1000)
    full = jobs.reorder.training_set(jobs.reorder_candidates(spark, sf001),
                                     read_raw(spark, sf001, "order_products_train"))
    assert capped.count() == 1000
    assert capped.select(*reorder.KEY).distinct().count() == 1000
    assert capped.join(full, capped.columns, "left_anti").count() == 0
    again = jobs.capped_training_set(spark, sf001, n=1000)
    assert spark_rows(again) == spark_rows(capped)


def test_first_row_is_a_row_of_the_table(spark, odd):
    row = jobs.first_new_subscriber(spark, odd)
    table = read_raw(spark, odd, "churn_new_customers")
    assert row.schema == table.schema and row.count() == 1
    same = [row[c].eqNullSafe(table[c]) for c in table.columns]
    assert row.join(table, same, "left_semi").count() == 1


def test_preview_is_bounded_subset(spark, sf001, store):
    preview = jobs.inventory_preview(spark, sf001, n=50, store=store)
    assert preview.count() == 50
    stored = store.read("inventory")
    assert preview.join(stored, preview.columns, "left_anti").count() == 0


def test_importance_reports(spark, sf001, store):
    forest = jobs.reorder_forest_importances(spark, sf001)
    assert [r.feature for r in forest.orderBy("position").collect()] == reorder.FEATURES
    assert abs(forest.agg(F.sum("importance")).first()[0] - 1.0) < 1e-6
    model = jobs.churn_model_importances(spark, sf001, store)
    names = [r.feature for r in model.orderBy("position").collect()]
    assert names[:2] == ["MonthlyCharges", "TotalCharges"]
    assert abs(model.agg(F.sum("importance")).first()[0] - 1.0) < 1e-6


def test_candidates_same_for_any_hot_split_and_materialization(spark, sf0001, store):
    history = reorder.purchase_history(read_raw(spark, sf0001, "order_products_prior"),
                                       read_raw(spark, sf0001, "shop_orders"))
    orders = read_raw(spark, sf0001, "shop_orders")
    stored = reorder.candidates(history, orders, lambda df, name: store.write(df, name), 64)
    want = spark_rows(stored)
    assert want
    for hot in (0, 1, 5000):
        assert spark_rows(reorder.candidates(history, orders, hot_products=hot)) == want


def test_feature_options(spark, sf0001, store):
    history = reorder.purchase_history(read_raw(spark, sf0001, "order_products_prior"),
                                       read_raw(spark, sf0001, "shop_orders"))
    orders = read_raw(spark, sf0001, "shop_orders")
    rate = reorder.candidates(history, orders, user_reorder_rate=True)
    assert rate.schema["u_reordered_ratio"].dataType.simpleString() == "double"
    assert rate.where(~F.col("u_reordered_ratio").between(0.0, 1.0)).count() == 0
    rows = jobs.churn_prepare(spark, sf0001, store).where(F.col("split") == "train").drop("split")
    model = churn.fit(rows, categorical=["Contract", "InternetService"], numeric=["MonthlyCharges", "tenure"])
    assert churn.predictions(model, rows).count() == rows.count()


def test_inventory_registers_named_relations(spark, sf0001, store):
    stored = jobs.inventory_gap(spark, sf0001, store)
    for name in ("aisles", "departments", "products", "orders", "order_products"):
        assert spark.catalog.tableExists(f"inventory_{name}")
    lines = spark.table("inventory_order_products")
    assert lines.count() == (read_raw(spark, sf0001, "order_products_prior").count()
                             + read_raw(spark, sf0001, "order_products_train").count())
    assert spark_rows(stored) == spark_rows(jobs.inventory_table(spark, sf0001))


def test_ingest_tables_are_partition_folders_of_the_status(spark, odd, store):
    status = jobs.retail_ingest(spark, odd, store)
    assert status.columns == ["source", "order_id", "product_id", "add_to_cart_order", "reordered", "status"]
    prior_ok = store.read("order_products_prior_clean")
    assert prior_ok.columns == ["order_id", "product_id", "add_to_cart_order", "reordered"]
    assert prior_ok.count() == status.where((F.col("source") == "prior") & (F.col("status") == "ok")).count()
    quarantine = store.read("order_products_quarantine")
    assert set(quarantine.columns) >= {"source", "status"}
    assert quarantine.count() == status.where(F.col("status") != "ok").count()
    assert quarantine.where(F.col("status") == "ok").count() == 0
