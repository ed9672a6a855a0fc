"""Model laws: probabilities are distributions, decoded labels follow them, stored models
score like the fitted ones, and the models beat predicting the majority class."""

from pyspark.sql import functions as F

from aislewise import jobs
from aislewise.operators import evaluation
from aislewise.plans import churn
from aislewise.sources.tables import read_raw


def test_churn_beats_majority_class(spark, sf01, store):
    preds = jobs.churn_train(spark, sf01, store)
    n = preds.count()
    assert n >= 1000
    acc = store.read("churn_metrics").first().accuracy
    majority = preds.groupBy("Churn").count().agg(F.max("count")).first()[0] / n
    assert acc > majority
    bad = preds.where(~F.col("churn_probability").between(0.0, 1.0)
                      | ~F.col("prediction").isin(0.0, 1.0)
                      | ~F.col("predicted_label").isin("Yes", "No")).count()
    assert bad == 0
    decoded = preds.select("label", "Churn").distinct().collect()
    assert len({r.label for r in decoded}) == len(decoded)


def test_raw_scores_and_probabilities(spark, sf001, store):
    scores = jobs.churn_raw_scores(spark, sf001, store)
    rows = scores.collect()
    assert rows
    for r in rows:
        assert abs(sum(r.raw_scores) - 20.0) < 1e-6
        assert abs(sum(r.probability) - 1.0) < 1e-9
        assert r.prediction == float(max(range(2), key=lambda i: r.probability[i]))
    assert len(rows) == store.read("churn_test_data").count()


def test_churn_score_masks_unscorable_rows(spark, odd, store):
    scored = jobs.churn_score(spark, odd, store)
    raw = read_raw(spark, odd, "churn_new_customers")
    assert scored.count() == raw.count()
    cleaned = churn.clean(raw)
    unscorable = cleaned.where(~churn.scorable(cleaned)).count()
    assert unscorable > 0
    assert scored.where(F.col("prediction").isNull()).count() == unscorable
    assert scored.where(F.col("prediction").isNull() & (F.col("churn_probability").isNotNull()
                                                       | F.col("predicted_label").isNotNull())).count() == 0
    wrong = scored.where(((F.col("churn_probability") > 0.5) & (F.col("predicted_label") != "Yes"))
                         | ((F.col("churn_probability") < 0.5) & (F.col("predicted_label") != "No"))).count()
    assert wrong == 0
    per_input = scored.groupBy(*churn.SCORING_COLUMNS).agg(
        F.countDistinct("churn_probability").alias("k")).where(F.col("k") > 1).count()
    assert per_input == 0


def test_churn_model_round_trip(spark, odd, store):
    both = jobs.churn_model_round_trip(spark, odd, store)
    assert both.count() == read_raw(spark, odd, "churn_new_customers").count()
    differ = both.where(~F.col("prediction_before").eqNullSafe(F.col("prediction_after"))
                        | ~F.col("probability_before").eqNullSafe(F.col("probability_after"))).count()
    assert differ == 0


def test_reorder_train_and_predict(spark, sf001, store):
    preds = jobs.reorder_train(spark, sf001, store)
    training = store.read("reorder_training_set")
    share = preds.count() / training.count()
    assert abs(share - 0.4) < 0.02
    f1 = evaluation.weighted_f1(preds, "reordered", "predicted_reordered").first().weighted_f1
    majority = preds.groupBy("reordered").count().orderBy(F.col("count").desc()).first().reordered
    base = evaluation.weighted_f1(preds.withColumn("m", F.lit(majority)), "reordered", "m").first().weighted_f1
    assert f1 >= base
    metrics = store.read("reorder_metrics").first()
    assert abs(metrics.weighted_f1 - f1) < 1e-12 and 0.0 <= metrics.accuracy <= 1.0
    out = jobs.reorder_predict(spark, sf001, store)
    scoring = store.read("reorder_scoring_set")
    assert out.count() == scoring.count()
    assert out.select("user_id", "product_id").distinct().count() == out.count()
    wrong = out.where(((F.col("reorder_probability") > 0.5) & (F.col("predicted_reordered") != 1))
                      | ((F.col("reorder_probability") < 0.5) & (F.col("predicted_reordered") != 0))).count()
    assert wrong == 0


def test_forest_round_trip(spark, sf0001, store):
    both = jobs.forest_save_load(spark, sf0001, store)
    assert both.count() > 0
    differ = both.where((F.col("prediction_before") != F.col("prediction_after"))
                        | (F.col("probability_before") != F.col("probability_after"))).count()
    assert differ == 0
