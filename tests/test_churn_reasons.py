"""Effects of single features on churn scores, and drift of the churn model, against their definitions."""

import random
from collections import Counter
from statistics import median as plain_median

import pytest
from pyspark.sql import functions as F

from aislewise import jobs
from aislewise.operators.drift import category_drift
from aislewise.operators.profiling import median
from aislewise.plans import churn, churn_insights


def test_median_of_any_count(spark):
    rng = random.Random(5)
    for n in (1, 2, 3, 4, 10, 11, 999, 30_000):
        values = [rng.choice([rng.gauss(0, 9), float(rng.randrange(4))]) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double")
        assert median(df.repartition(3), "v") == plain_median(values)
    assert median(spark.createDataFrame([(None,)], "v double"), "v") is None


@pytest.fixture(scope="module")
def scored(spark, odd, tmp_path_factory):
    from aislewise.sources.stage import StageStore
    store = StageStore(spark, str(tmp_path_factory.mktemp("churn")))
    return store, jobs.churn_reasons(spark, odd, store).collect()


def test_effects_equal_scores_of_changed_rows(spark, scored):
    store, got = scored
    prepared = store.read("churn_prepared").toPandas()
    rows = store.read("churn_test_output").where("churn_probability IS NOT NULL")
    assert len(got) == 18 * rows.count() > 0 and {r.feature_name for r in got} == set(churn_insights.FEATURES)
    model = store.load_model(churn.PipelineModel, "churn_model")
    for name in ("Contract", "SeniorCitizen", "TotalCharges"):
        values = prepared[name].tolist()
        counts = Counter(values)
        typical = plain_median(values) if name in churn.NUMERIC else min(counts, key=lambda v: (-counts[v], str(v)))
        raw = rows.select(*churn.SCORING_COLUMNS).withColumn(name, F.lit(typical))
        after = churn.score(model, raw).select("customerID", "churn_probability").collect()
        before = rows.select("customerID", "churn_probability").collect()
        want = sorted((b[0], round(b[1] - a[1], 9)) for a, b in zip(after, before, strict=True))
        assert sorted((r.customerID, round(r.effect, 9)) for r in got if r.feature_name == name) == want
    assert any(r.effect > 0 for r in got) and any(r.effect < 0 for r in got)


def test_typical_values_have_no_effect(spark, scored):
    store, got = scored
    typical = churn_insights.typical_values(store.read("churn_prepared"))
    rows = store.read("churn_test_output").where("churn_probability IS NOT NULL").collect()
    own = {(r.customerID, f) for r in rows for f in churn_insights.FEATURES if str(r[f]) != str(typical[f])}
    assert all(r.effect == 0 for r in got if (r.customerID, r.feature_name) not in own)


def test_category_drift_by_hand(spark):
    rows = [(False, "a", "x", None), (False, "a", "x", "k"), (False, "b", "x", None), (False, None, "x", None),
            (True, "a", "y", None), (True, "c", "y", None)]
    df = spark.createDataFrame(rows, "new boolean, some string, apart string, one_side string")
    got = {r[0]: tuple(r)[1:] for r in category_drift(df, ["some", "apart", "one_side"], "new").collect()}
    assert got["some"] == (3, 2, pytest.approx((1 / 6 + 1 / 3 + 1 / 2) / 2), True)
    assert got["apart"] == (4, 2, 1.0, True) and got["one_side"] == (1, 0, None, None)


def test_model_drift_covers_features_and_score(spark, odd, scored):
    store, _ = scored
    got = {r.feature_name: r for r in jobs.churn_model_drift(spark, odd, store).collect()}
    assert set(got) == {*churn_insights.FEATURES, "churn_probability"}
    prepared, new = store.read("churn_prepared"), store.read("churn_test_output")
    assert got["churn_probability"].new_rows == new.where("churn_probability IS NOT NULL").count()
    assert got["churn_probability"].training_rows == prepared.count()
    assert got["Contract"].training_mean is None and got["MonthlyCharges"].new_mean == pytest.approx(
        new.agg(F.avg("MonthlyCharges")).first()[0])
    model = store.load_model(churn.PipelineModel, "churn_model")
    same = churn_insights.model_drift(model, prepared, churn.score(model, prepared)).collect()
    assert len(same) == 19 and all(r.drift == 0 and not r.drifted for r in same)
