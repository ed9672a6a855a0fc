"""Runnable jobs: each reads the raw Parquet tables under ``data_dir`` and returns a DataFrame.

Every function here takes ``(spark, data_dir)`` first. Jobs that store results write them
as stage tables (see ``aislewise.sources.stage``) under the session's shared checkpoint
folder and return the stored table read back.
"""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions import tenure_bucket, text_to_float
from aislewise.operators import cleaning, drift, encoding, evaluation, profiling, sampling
from aislewise.operators.models import class_labels
from aislewise.plans import (
    baskets,
    churn,
    churn_insights,
    churn_tuning,
    inventory,
    order_days,
    product_names,
    reach,
    reorder,
    reorder_model,
    sales_forecast,
    segments,
    sequences,
    substitutes,
    suggestions,
    timing,
)
from aislewise.sources import csv, ingest
from aislewise.streaming import lapsed_shoppers as lapsed_stream
from aislewise.streaming import weekday_sales as weekday_stream
from aislewise.sources.schemas import ADDON_SERVICE_COLUMNS, CHURN_NEW_CUSTOMERS, RAW_TABLES
from aislewise.sources.stage import StageStore
from aislewise.sources.tables import read_raw, register_retail_views, union_order_lines

log = logging.getLogger("aislewise")


def store_for(spark: SparkSession, data_dir: str | StageStore) -> StageStore:
    """The stage store of one input folder: tables derived from different inputs never mix.
    Inputs that were loaded into a store share it with their results."""
    if isinstance(data_dir, StageStore):
        return data_dir
    path = data_dir.rstrip("/")
    tag = hashlib.sha1(path.encode()).hexdigest()[:10]
    return StageStore.for_session(spark, f"aislewise/{os.path.basename(path) or 'data'}-{tag}")


def _store(spark: SparkSession, store: StageStore | None, data_dir: str = "") -> StageStore:
    return store if store is not None else store_for(spark, data_dir)


def _lines_both(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_order_lines(read_raw(spark, data_dir, "order_products_prior"),
                             read_raw(spark, data_dir, "order_products_train"))


def _dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.product_dims(read_raw(spark, data_dir, "products"),
                                  read_raw(spark, data_dir, "aisles"),
                                  read_raw(spark, data_dir, "departments"))


# -- inventory ----------------------------------------------------------------------------

def union_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order lines of both files as one table."""
    return _lines_both(spark, data_dir)


def order_lines_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history: every prior line with its order."""
    return inventory.join_order_lines(read_raw(spark, data_dir, "order_products_prior"),
                                      read_raw(spark, data_dir, "shop_orders"))


def product_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product with its aisle and department names."""
    return _dims(spark, data_dir)


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of both files with its weekday, aisle and department."""
    return inventory.sales_star(_lines_both(spark, data_dir),
                                read_raw(spark, data_dir, "shop_orders"), _dims(spark, data_dir))


def sales_lines_with_group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined line with its (weekday, department, product) sales total."""
    return inventory.window_sum(_lines_both(spark, data_dir),
                                read_raw(spark, data_dir, "shop_orders"), _dims(spark, data_dir))


def weekday_sales(spark: SparkSession, data_dir: str,
                  measure: str = "add_to_cart_order") -> DataFrame:
    """Sales figure per weekday, department and product over both line files."""
    return inventory.weekday_sales(_lines_both(spark, data_dir),
                                   read_raw(spark, data_dir, "shop_orders"),
                                   _dims(spark, data_dir), measure)


def weekday_sales_in_sql(spark: SparkSession, data_dir: str,
                         measure: str = "add_to_cart_order") -> DataFrame:
    """Weekday sales written as Spark SQL over the raw tables bound as named relations."""
    return inventory.weekday_sales_sql(_lines_both(spark, data_dir),
                                       read_raw(spark, data_dir, "shop_orders"),
                                       _dims(spark, data_dir), measure)


def inventory_table(spark: SparkSession, data_dir: str,
                    measure: str = "add_to_cart_order") -> DataFrame:
    """The inventory result computed from the raw tables, not stored."""
    return inventory.inventory_gap(weekday_sales(spark, data_dir, measure))


def inventory_gap(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                  table: str = "inventory", measure: str = "add_to_cart_order") -> DataFrame:
    """Register the five retail relations by name (both line files as one), compute the
    inventory table from them, store it (replacing the previous version) and return the
    stored rows."""
    views = register_retail_views(spark, data_dir)
    dims = inventory.product_dims(spark.table(views["products"]), spark.table(views["aisles"]),
                                  spark.table(views["departments"]))
    sales = inventory.weekday_sales(spark.table(views["order_products"]),
                                    spark.table(views["orders"]), dims, measure)
    return _store(spark, store, data_dir).write(inventory.inventory_gap(sales), table)


def inventory_product_check(spark: SparkSession, data_dir: str,
                            product_id: int | None = None) -> DataFrame:
    """Spot check: the inventory rows of one product, by default the one with the most
    prior lines."""
    if product_id is None:
        product_id = inventory.busiest_product(read_raw(spark, data_dir, "order_products_prior"))
    return inventory.product_check(inventory_table(spark, data_dir), product_id)


def inventory_overwrite(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                        table: str = "inventory") -> DataFrame:
    """Store the inventory result under a name twice; the name holds it exactly once."""
    st = _store(spark, store, data_dir)
    stored = st.write(inventory_table(spark, data_dir), table)
    return st.write(stored, table)


def inventory_preview(spark: SparkSession, data_dir: str, n: int = 1000,
                      store: StageStore | None = None, table: str = "inventory") -> DataFrame:
    """A bounded look at the stored inventory table (computed and stored if absent). A table
    stored before the raw tables changed is shown as it is."""
    st = _store(spark, store, data_dir)
    if not st.exists(table):
        inventory_gap(spark, data_dir, st, table)
    return st.preview(table, n)


def inventory_weekly_trend(spark: SparkSession, data_dir: str, measure: str = "add_to_cart_order",
                           order_dates: DataFrame | None = None) -> DataFrame:
    """Sales figure per product, weekday and calendar week, and its change from the week before.
    ``order_dates`` replaces the raw dates, for example by those that ``order_date_repair`` completed."""
    dates = order_dates if order_dates is not None else read_raw(spark, data_dir, "order_dates")
    return inventory.weekly_trend(_lines_both(spark, data_dir), read_raw(spark, data_dir, "shop_orders"),
                                  dates, _dims(spark, data_dir), measure)


def order_date_repair(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Every order with its date, missing ones estimated from the shopper's other orders; stored as
    ``order_dates_completed``."""
    completed = order_days.completed_dates(read_raw(spark, data_dir, "shop_orders"), read_raw(spark, data_dir, "order_dates"))
    return _store(spark, store, data_dir).write(completed, "order_dates_completed")


def matched_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product with the main product of those listed under nearly the same name."""
    return product_names.matched_product_names(read_raw(spark, data_dir, "products"))


def bought_together(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Pairs of products often bought in the same order, with confidence and lift."""
    return baskets.bought_together(_lines_both(spark, data_dir), read_raw(spark, data_dir, "products"),
                                   min_share)


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, others of its aisle that shoppers buy instead of it and seldom with it."""
    return substitutes.substitute_products(_lines_both(spark, data_dir), read_raw(spark, data_dir, "shop_orders"),
                                           read_raw(spark, data_dir, "products"))


def weekly_sales_forecast(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                          measure: str = "add_to_cart_order") -> DataFrame:
    """Each product's forecast sales figure for the coming calendar week, with the error to expect;
    stored as ``weekly_sales_forecast``."""
    forecast = sales_forecast.weekly_sales_forecast(
        _lines_both(spark, data_dir), read_raw(spark, data_dir, "shop_orders"), read_raw(spark, data_dir, "order_dates"),
        _dims(spark, data_dir), measure)
    return _store(spark, store, data_dir).write(forecast, "weekly_sales_forecast")


# -- shoppers -----------------------------------------------------------------------------

def new_product_suggestions(spark: SparkSession, data_dir: str, store: StageStore | None = None, top: int = 10) -> DataFrame:
    """Per shopper, ``top`` products they never bought and are likely to take up; stored as
    ``new_product_suggestions``. How many of them are in the shoppers' latest baskets, beside the
    same figure for the most bought products, is stored as ``suggestion_hits`` and logged."""
    st, orders = _store(spark, store, data_dir), read_raw(spark, data_dir, "shop_orders")
    best, popular = suggestions.best_new_products(read_raw(spark, data_dir, "order_products_prior"), orders,
                                                  read_raw(spark, data_dir, "products"), top,
                                                  materialize=lambda df, name: st.write(df, f"suggestion_{name}"))
    stored = st.write(best, "new_product_suggestions")
    latest = read_raw(spark, data_dir, "order_products_train")
    found = [(name, suggestions.hits(rows, latest, orders)) for name, rows in (("suggested", stored), ("most bought", popular))]
    log.info("new products in the latest baskets: %s", found)
    st.write(spark.createDataFrame(found, "method string, hits long"), "suggestion_hits")
    return stored


def next_order_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shoppers still waiting to order again so many days after their first or any later order."""
    return timing.next_order_timing(read_raw(spark, data_dir, "shop_orders"), read_raw(spark, data_dir, "order_dates"))


def shopper_reach(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                  spans: Sequence[int] = (1, 4, 13, 52)) -> DataFrame:
    """How many different shoppers each aisle reached in the weeks up to each week, for several
    spans. The weekly summaries are stored as ``aisle_week_shoppers``; ``reach.shoppers_reached``
    answers any other span from them."""
    weekly = reach.weekly_shoppers(_lines_both(spark, data_dir), *(
        read_raw(spark, data_dir, t) for t in ("shop_orders", "order_dates", "products")))
    return reach.shoppers_reached(_store(spark, store, data_dir).write(weekly, "aisle_week_shoppers"), spans)


def shopper_segments(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                     fewest: int = 2, most: int = 8) -> DataFrame:
    """Shoppers grouped by their buying habits. The silhouette of each number of segments tried is
    stored as ``segment_silhouettes`` and logged."""
    st = _store(spark, store, data_dir)
    habits = segments.shopper_habits(read_raw(spark, data_dir, "shop_orders"), read_raw(spark, data_dir, "order_products_prior"))
    found, tried = segments.shopper_segments(habits, fewest, most)
    log.info("silhouette per number of segments: %s", tried)
    st.write(spark.createDataFrame(tried, "segments int, silhouette double"), "segment_silhouettes")
    return st.write(found, "shopper_segments")


def purchase_sequences(spark: SparkSession, data_dir: str, min_share: float = 0.2, longest: int = 3) -> DataFrame:
    """Lists of products that many shoppers buy in this sequence, in later orders."""
    return sequences.purchase_sequences(_lines_both(spark, data_dir), read_raw(spark, data_dir, "shop_orders"),
                                        min_share, longest)


# -- reorder ------------------------------------------------------------------------------

def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder.purchase_history(read_raw(spark, data_dir, "order_products_prior"),
                                    read_raw(spark, data_dir, "shop_orders"))


def _line_count(spark: SparkSession, data_dir: str) -> int:
    return read_raw(spark, data_dir, "order_products_prior").count()


def _pairs_table(spark: SparkSession, data_dir: str, store: StageStore | None = None):
    st = _store(spark, store, data_dir)
    return lambda df, name: st.write(df, f"reorder_{name}")


def _candidates(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return reorder.candidates(_history(spark, data_dir), read_raw(spark, data_dir, "shop_orders"),
                              _pairs_table(spark, data_dir, store), line_count=_line_count(spark, data_dir))


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder.training_set(_candidates(spark, data_dir),
                                read_raw(spark, data_dir, "order_products_train"))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper: number of orders and whether anything was ever reordered."""
    return reorder.user_features(reorder.basket_history(read_raw(spark, data_dir, "order_products_prior"),
                                                        read_raw(spark, data_dir, "shop_orders")))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: purchases and reorder rate."""
    return reorder.product_features(_history(spark, data_dir))


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper and product: purchases, first purchase, span and rate."""
    return reorder.user_product_features(_history(spark, data_dir), _pairs_table(spark, data_dir),
                                         _line_count(spark, data_dir))


def reorder_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every previously bought product of a shopper with ten features and the next order."""
    return _candidates(spark, data_dir)


def reorder_training_set(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                         max_rows: int | None = None, seed: int = 7,
                         candidates: DataFrame | None = None) -> DataFrame:
    """Labelled candidates of known next baskets, stored as ``reorder_training_set``; the
    row count per label value is stored as ``reorder_class_balance`` and logged.
    ``max_rows`` caps the rows (off by default)."""
    st = _store(spark, store, data_dir)
    cands = candidates if candidates is not None else _candidates(spark, data_dir, st)
    rows = reorder.training_set(cands, read_raw(spark, data_dir, "order_products_train"))
    stored = st.write(rows, "reorder_training_set")
    if max_rows is not None:
        stored = st.write(sampling.cap_rows(stored, max_rows, seed, reorder.KEY),
                          "reorder_training_set")
    balance = st.write(profiling.class_balance(stored, "reordered"), "reorder_class_balance")
    log.info("reorder training rows per label: %s",
             {r["reordered"]: r["count"] for r in balance.collect()})
    return stored


def reorder_scoring_set(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                        max_rows: int | None = None, seed: int = 7,
                        candidates: DataFrame | None = None) -> DataFrame:
    """Unlabelled candidates of withheld baskets, stored as ``reorder_scoring_set``."""
    st = _store(spark, store, data_dir)
    cands = candidates if candidates is not None else _candidates(spark, data_dir, st)
    stored = st.write(reorder.scoring_set(cands), "reorder_scoring_set")
    if max_rows is not None:
        stored = st.write(sampling.cap_rows(stored, max_rows, seed, reorder.KEY),
                          "reorder_scoring_set")
    return stored


def reorder_train(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                  training: DataFrame | None = None) -> DataFrame:
    """Split the stored training set 60/40, fit the forest, store the model, store and
    return the hold-out predictions; weighted F1 and accuracy are stored as
    ``reorder_metrics`` and logged."""
    st = _store(spark, store, data_dir)
    rows = training if training is not None else reorder_training_set(spark, data_dir, st)
    parts = reorder_model.split(rows)
    fitted = parts.where(F.col("part") == "fit").drop("part")
    log.info("reorder training rows left out for a missing feature: %s",
             reorder_model.incomplete(fitted).count())
    model = reorder_model.fit(fitted)
    st.save_model(model, "reorder_model")
    holdout = parts.where(F.col("part") == "holdout").drop("part")
    preds = st.write(reorder_model.holdout_predictions(model, holdout), "reorder_predictions")
    metrics = st.write(evaluation.classification_metrics(preds, "reordered", "predicted_reordered"),
                       "reorder_metrics").first()
    log.info("reorder hold-out: weighted_f1=%s accuracy=%s", metrics["weighted_f1"], metrics["accuracy"])
    return preds


def _reorder_model(spark: SparkSession, data_dir: str, st: StageStore) -> PipelineModel:
    if not st.has_model("reorder_model"):
        reorder_train(spark, data_dir, st)
    return st.load_model(PipelineModel, "reorder_model")


def reorder_predict(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                    scoring: DataFrame | None = None) -> DataFrame:
    """Predict every candidate of a withheld basket with the stored model; one row each,
    stored as ``reorder_eval_output``."""
    st = _store(spark, store, data_dir)
    cands = None
    if scoring is None:
        cands = _candidates(spark, data_dir, st)  # one history pass for the scoring set and a missing model
        if not st.has_model("reorder_model"):
            reorder_train(spark, data_dir, st, reorder_training_set(spark, data_dir, st, candidates=cands))
    model = _reorder_model(spark, data_dir, st)
    rows = scoring if scoring is not None else reorder_scoring_set(spark, data_dir, st, candidates=cands)
    return st.write(reorder_model.predict(model, rows), "reorder_eval_output")


def reorder_forecast(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """The whole reorder job: training and scoring sets, profile, training, evaluation and
    predictions for withheld baskets. Every output is replaced on a rerun."""
    st = _store(spark, store, data_dir)
    cands = st.write(_candidates(spark, data_dir, st), "reorder_candidates", partition_by=["eval_set"])
    training = reorder_training_set(spark, data_dir, st, candidates=cands)
    scoring = reorder_scoring_set(spark, data_dir, st, candidates=cands)
    st.write(profiling.table_profile(training), "reorder_training_profile")
    reorder_train(spark, data_dir, st, training)
    return reorder_predict(spark, data_dir, st, scoring)


def reorder_feature_drift(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """How far each reorder feature's distribution differs between training and scoring candidates."""
    rows = _candidates(spark, data_dir).where(F.col("eval_set").isin("train", "test"))
    return drift.feature_drift(rows.withColumn("_scoring", F.col("eval_set") == "test"), reorder.FEATURES,
                               "_scoring", threshold)


def reorder_demand(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per product, how many shoppers are predicted to buy it again, beside its usual sales
    figure; stored as ``reorder_demand``. Uses the stored predictions and inventory, and makes
    what is not stored yet."""
    st = _store(spark, store, data_dir)
    predictions = st.read("reorder_eval_output") if st.exists("reorder_eval_output") else reorder_predict(
        spark, data_dir, st)
    gaps = st.read("inventory") if st.exists("inventory") else inventory_gap(spark, data_dir, st)
    demand = reorder.demand(predictions, gaps,
                            *(read_raw(spark, data_dir, t) for t in ("products", "aisles", "departments")))
    return st.write(demand, "reorder_demand")


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column summary of the reorder training set."""
    return profiling.table_profile(_training_rows(spark, data_dir))


def training_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value of the reorder training set, smallest class first."""
    return profiling.class_balance(_training_rows(spark, data_dir), "reordered")


def capped_training_set(spark: SparkSession, data_dir: str, n: int = 100000,
                        seed: int = 7) -> DataFrame:
    """At most ``n`` training rows, chosen by a seeded hash of the key."""
    st = store_for(spark, data_dir)
    stored = st.write(_training_rows(spark, data_dir), "reorder_training_uncapped")
    return sampling.cap_rows(stored, n, seed, reorder.KEY)


def training_feature_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's ten features as one ordered array of doubles."""
    return encoding.feature_array(_training_rows(spark, data_dir), reorder.FEATURES, reorder.KEY)


def reorder_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 20-tree forest on the fitted part of the training set and report each
    feature's importance."""
    st = store_for(spark, data_dir)
    rows = st.write(_training_rows(spark, data_dir), "reorder_training_forest")
    model = reorder_model.fit(reorder_model.split(rows).where(F.col("part") == "fit").drop("part"))
    importances = reorder_model.forest_of(model).featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(i, name, float(v)) for i, (name, v) in enumerate(zip(reorder.FEATURES, importances))],
        "position int, feature string, importance double")


def forest_save_load(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Store the bare forest, load it back and score the scoring set with both copies."""
    st = _store(spark, store, data_dir)
    cands = st.write(_candidates(spark, data_dir, st), "reorder_candidates", partition_by=["eval_set"])
    training = st.write(reorder.training_set(cands, read_raw(spark, data_dir, "order_products_train")),
                        "reorder_training_forest")
    model = reorder_model.fit(reorder_model.split(training).where(F.col("part") == "fit").drop("part"))
    forest = reorder_model.forest_of(model)
    path = st.save_model(forest, "reorder_forest")
    loaded = RandomForestClassificationModel.load(path)
    positive = _positive_index(model)
    scoring = st.write(reorder.scoring_set(cands), "reorder_scoring_forest")
    return reorder_model.compare_forests(forest, loaded, scoring, positive)


def _positive_index(model: PipelineModel) -> int | None:
    """Where the model's probabilities hold that of a reorder; None if it never saw one."""
    labels = class_labels(model)
    return labels.index(reorder_model.POSITIVE) if reorder_model.POSITIVE in labels else None


def scoring_set_appended_twice(spark: SparkSession, data_dir: str,
                               store: StageStore | None = None) -> DataFrame:
    """Start an empty named table, append the scoring set twice and read it back."""
    st = _store(spark, store, data_dir)
    rows = st.write(reorder.scoring_set(_candidates(spark, data_dir, st)), "reorder_scoring_set")
    st.create_empty("reorder_scoring_appended", rows.schema)
    st.write(rows, "reorder_scoring_appended", mode="append")
    return st.write(rows, "reorder_scoring_appended", mode="append")


def train_lines_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-basket lines with a missing reordered flag replaced by 0."""
    return cleaning.fill_nulls(read_raw(spark, data_dir, "order_products_train"), {"reordered": 0})


def orders_of_set(spark: SparkSession, data_dir: str, value: str = "train") -> DataFrame:
    """Orders whose eval_set equals ``value`` exactly."""
    return read_raw(spark, data_dir, "shop_orders").where(F.col("eval_set") == F.lit(value))


def future_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's future orders: eval_set 'train' or 'test'."""
    return reorder.future_orders(read_raw(spark, data_dir, "shop_orders"))


def users_with_future_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper with history and their future orders, if any (left join)."""
    return reorder.users_with_future_order(_history(spark, data_dir),
                                           read_raw(spark, data_dir, "shop_orders"))


def first_purchases_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each first purchase of a product with the shopper's total order count (right join)."""
    return reorder.first_purchases_with_user_total(_history(spark, data_dir),
                                                   _pairs_table(spark, data_dir), _line_count(spark, data_dir))


def candidates_with_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of known baskets left-joined to the basket's lines of the same product."""
    return reorder.label_candidates_with_lines(_candidates(spark, data_dir),
                                               read_raw(spark, data_dir, "order_products_train"))


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table."""
    return profiling.row_counts({name: read_raw(spark, data_dir, name) for name in RAW_TABLES})


# -- churn --------------------------------------------------------------------------------

def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "churn_customers")


def _new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "churn_new_customers")


def churn_prepare(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Prepared subscribers with their split; train rows are stored as
    ``churn_training_data`` and test rows as ``churn_test_data``, each replaced."""
    st = _store(spark, store, data_dir)
    prepared = st.write(churn.prepare(_customers(spark, data_dir)), "churn_prepared",
                        partition_by=["split"])
    for part, table in (("train", "churn_training_data"), ("test", "churn_test_data")):
        st.view(table, "churn_prepared", [c for c in prepared.columns if c != "split"], f"split = '{part}'")
    return prepared


def churn_train(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Fit the churn model on the stored training rows, score the test rows, store the
    predictions (``churn_predictions_data``), the model and the hold-out accuracy."""
    st = _store(spark, store, data_dir)
    churn_prepare(spark, data_dir, st)
    model = churn.fit(st.read("churn_training_data"))
    st.save_model(model, "churn_model")
    preds = st.write(churn.predictions(model, st.read("churn_test_data")), "churn_predictions_data")
    metrics = st.write(churn.accuracy_of(preds), "churn_metrics").first()
    log.info("churn hold-out accuracy=%s over %s rows", metrics["accuracy"], metrics["n_rows"])
    return preds


def _churn_model(spark: SparkSession, data_dir: str, st: StageStore) -> PipelineModel:
    if not st.has_model("churn_model"):
        churn_train(spark, data_dir, st)
    return st.load_model(PipelineModel, "churn_model")


def churn_score(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Score every new subscriber with the stored model; stored as ``churn_test_output``."""
    st = _store(spark, store, data_dir)
    model = _churn_model(spark, data_dir, st)
    return st.write(churn.score(model, _new_customers(spark, data_dir)), "churn_test_output")


def churn_workflow(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Preparation, training and scoring in order, each after the previous succeeded."""
    st = _store(spark, store, data_dir)
    churn_train(spark, data_dir, st)
    return churn_score(spark, data_dir, st)


def churn_score_files(spark: SparkSession, data_dir: str, store: StageStore, model: str) -> DataFrame:
    """Score the subscriber comma files in ``data_dir`` with the churn model stored at the path
    ``model``; the result replaces ``churn_file_scores`` in ``store``. Nothing is trained: a path
    without a model is an error, and earlier results stay."""
    fitted = PipelineModel.load(model)
    rows = cleaning.cast_columns(csv.read_csv_strings(spark, data_dir, keep_empty=True), CHURN_NEW_CUSTOMERS)
    return store.write(churn.score(fitted, rows), "churn_file_scores")


def churn_tune(spark: SparkSession, data_dir: str, store: StageStore | None = None,
               candidates: list[churn_tuning.Candidate] | None = None) -> DataFrame:
    """Cross-validate several churn classifiers, fit the best on all training rows, store it as
    ``churn_best_model`` and report its accuracy on the test rows."""
    st = _store(spark, store, data_dir)
    churn_prepare(spark, data_dir, st)
    training, tried = st.read("churn_training_data"), candidates or churn_tuning.candidates()
    scores = [churn_tuning.cross_validate(c, training) for c in tried]
    best = scores.index(max(scores))
    model = churn_tuning.fit(tried[best], training)
    st.save_model(model, "churn_best_model")
    tested = churn_tuning.accuracy(model, st.read("churn_test_data"))
    return st.write(spark.createDataFrame(
        [(c.model, c.settings, s, i == best, tested if i == best else None)
         for i, (c, s) in enumerate(zip(tried, scores, strict=True))],
        "model string, settings string, cv_accuracy double, chosen boolean, test_accuracy double"),
        "churn_tuning")


def churn_reasons(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """How much each feature raises or lowers each new subscriber's churn score, by the stored
    model; stored as ``churn_reasons``."""
    st = _store(spark, store, data_dir)
    scored = churn_score(spark, data_dir, st)
    typical = churn_insights.typical_values(st.read("churn_prepared"))
    return st.write(churn_insights.reasons(_churn_model(spark, data_dir, st), scored, typical), "churn_reasons")


def churn_model_drift(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                      threshold: float = 0.1) -> DataFrame:
    """How far new subscribers and their churn scores differ from those the stored model was made
    for; stored as ``churn_model_drift``."""
    st = _store(spark, store, data_dir)
    scored = churn_score(spark, data_dir, st)
    return st.write(churn_insights.model_drift(_churn_model(spark, data_dir, st), st.read("churn_prepared"), scored,
                                               threshold), "churn_model_drift")


def churn_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which subscriber groups leave most, and the monthly revenue that leaves with them."""
    return churn.breakdown(churn.prepare(_customers(spark, data_dir)))


def tenure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber row with its tenure band."""
    return _customers(spark, data_dir).select(
        "customerID", "tenure", tenure_bucket("tenure").alias("tenure_group"))


def total_charges_as_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw TotalCharges text next to its float value (non-numbers NULL)."""
    return _customers(spark, data_dir).select(
        "customerID", F.col("TotalCharges").alias("TotalCharges_raw"),
        text_to_float("TotalCharges").alias("TotalCharges"))


def subscribers_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw subscriber rows with no NULL (or NaN) in any column."""
    return cleaning.drop_null_rows(_customers(spark, data_dir))


def collapsed_addon_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """'No internet service' replaced with 'No' in the six add-on service columns."""
    df = cleaning.collapse_category(_customers(spark, data_dir), ADDON_SERVICE_COLUMNS,
                                    "No internet service", "No")
    return df.select("customerID", "MultipleLines", *ADDON_SERVICE_COLUMNS)


def distinct_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct raw subscriber row."""
    return _customers(spark, data_dir).distinct()


def subscriber_split(spark: SparkSession, data_dir: str, seed: int = 200,
                     weights: dict[str, float] | None = None) -> DataFrame:
    """Every raw subscriber row with a seeded ``split`` by ``weights`` (70/30 by default)."""
    return sampling.train_test_split(_customers(spark, data_dir), weights, seed)


def churn_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each category of the sixteen churn categorical columns."""
    return encoding.category_index_table(churn.prepare(_customers(spark, data_dir)), churn.CATEGORICAL)


def churn_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the churn label values (0.0 the more frequent)."""
    return encoding.label_index_table(churn.prepare(_customers(spark, data_dir)), "Churn")


def churn_one_hot(spark: SparkSession, data_dir: str, column: str = "Contract") -> DataFrame:
    """One churn category column as k-1 indicator values."""
    prepared = churn.prepare(_customers(spark, data_dir)).select("customerID", column)
    # stored once, as the encoder reads it to learn the categories and again to encode
    stored = store_for(spark, data_dir).write(prepared, f"churn_{column}")
    return encoding.one_hot_array(stored, column, ["customerID"])


def churn_model_importances(spark: SparkSession, data_dir: str,
                            store: StageStore | None = None) -> DataFrame:
    """Fit and store the churn pipeline; report each assembled feature's importance."""
    st = _store(spark, store, data_dir)
    churn_prepare(spark, data_dir, st)
    model = churn.fit(st.read("churn_training_data"))
    st.save_model(model, "churn_model")
    return churn.feature_importances(spark, model, st.read("churn_training_data"))


def churn_raw_scores(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Raw scores, probabilities and predicted index of each churn test row."""
    st = _store(spark, store, data_dir)
    model = _churn_model(spark, data_dir, st)
    return churn.raw_scores(model, st.read("churn_prepared").where("split = 'test'").drop("split"))


def churn_model_round_trip(spark: SparkSession, data_dir: str,
                           store: StageStore | None = None) -> DataFrame:
    """Score new subscribers with the fitted model and with its stored-and-loaded copy."""
    st = _store(spark, store, data_dir)
    churn_prepare(spark, data_dir, st)
    model = churn.fit(st.read("churn_training_data"))
    path = st.save_model(model, "churn_model")
    loaded = PipelineModel.load(path)
    new = _new_customers(spark, data_dir)
    return churn.compare_models(model, loaded, new)


def first_new_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single new-subscriber row with the table's column types."""
    return sampling.first_row(_new_customers(spark, data_dir))


# -- ingest -------------------------------------------------------------------------------

def retail_ingest(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Type and check both line files: store the status of every line
    (`order_line_status`), the `ok` lines per source (`order_products_prior_clean`,
    `order_products_train_clean`) and the rest (`order_products_quarantine`).

    The status table is written once, partitioned by source and status; the clean and
    quarantine tables are views of its partitions, so no line is written twice.
    """
    st = _store(spark, store, data_dir)
    status = st.write(ingest.line_status(
        {"prior": read_raw(spark, data_dir, "order_products_prior"),
         "train": read_raw(spark, data_dir, "order_products_train")},
        read_raw(spark, data_dir, "shop_orders"), read_raw(spark, data_dir, "products")),
        "order_line_status", partition_by=["source", "status"]).select(*ingest.STATUS_COLUMNS)
    for source in ("prior", "train"):
        st.view(f"order_products_{source}_clean", "order_line_status", ingest.LINE_COLUMNS,
                f"source = '{source}' AND status = 'ok'")
    st.view("order_products_quarantine", "order_line_status", ingest.STATUS_COLUMNS, "status != 'ok'")
    return status


# -- streaming ----------------------------------------------------------------------------

def weekday_sales_stream(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekday sales kept current from the line files of ``data_dir`` as a file stream;
    progress is checkpointed, so a rerun resumes and only new files are read."""
    st = _store(spark, store, data_dir)
    return weekday_stream.run_until_caught_up(
        spark, data_dir, read_raw(spark, data_dir, "shop_orders"), _dims(spark, data_dir), st,
        max_files_per_trigger=max_files_per_trigger)


def lapsed_shopper_stream(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                          after_days: int = 30) -> DataFrame:
    """Shoppers who stopped ordering for more than ``after_days`` days and when they came back, kept
    current from the dated orders of ``data_dir`` as a file stream; stored as ``lapsed_shoppers``."""
    # a pattern, as it matches a table stored as one file and one stored as a folder
    return lapsed_stream.run_until_caught_up(spark, f"{data_dir.rstrip('/')}/order_dates*.parquet",
                                             read_raw(spark, data_dir, "shop_orders"), _store(spark, store, data_dir),
                                             after_days=after_days)
