"""What drives each subscriber's churn score, and whether the churn model still fits its subscribers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators import drift, models
from aislewise.operators.profiling import median
from aislewise.plans import churn

FEATURES = [*churn.CATEGORICAL, *churn.NUMERIC]


def typical_values(prepared: DataFrame) -> dict[str, str | float]:
    """Per churn feature, the median of a charge and the most frequent value of a category (the
    first in alphabetical order of several). One value each, so they fit on the driver."""
    values = churn.text_categoricals(prepared).unpivot([], churn.CATEGORICAL, "feature_name", "value")
    most = (values.where(F.col("value").isNotNull()).groupBy("feature_name", "value").count()
            .groupBy("feature_name").agg(F.min_by("value", F.struct(-F.col("count"), "value"))))
    return {**dict(map(tuple, most.collect())), **{c: median(prepared, c) for c in churn.NUMERIC}}


def reasons(model: PipelineModel, scored: DataFrame, typical: dict[str, str | float]) -> DataFrame:
    """Per scored subscriber and feature, how much the subscriber's own value raises the churn
    probability over that of the same subscriber with a typical value.

    ``scored`` is a result of ``churn.score`` by the same model; rows without a probability are
    left out, repeated rows are explained each. Rows are multiplied by the number of features and
    scored where they are; nothing is shuffled.
    """
    rows = churn.text_categoricals(scored.where(F.col("churn_probability").isNotNull()))
    changed = rows.withColumn("feature_name", F.explode(F.array(*map(F.lit, FEATURES)))).select(
        "customerID", "feature_name", "churn_probability",
        *[F.when(F.col("feature_name") == c, F.lit(typical[c])).otherwise(F.col(c)).alias(c) for c in FEATURES])
    return model.transform(changed).select(
        "customerID", "feature_name", "churn_probability",
        (F.col("churn_probability") - models.probability_of(model, churn.POSITIVE)).alias("effect"))


def model_drift(model: PipelineModel, prepared: DataFrame, scored: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Per churn feature and for the churn probability, how far new subscribers (``scored``, by
    ``churn.score``) differ from those the model was made for (``prepared``)."""
    known = model.transform(churn.text_categoricals(prepared)).select(
        F.lit(False).alias("_new"), *FEATURES,
        models.probability_of(model, churn.POSITIVE).alias("churn_probability"))
    new = churn.text_categoricals(scored).select(F.lit(True).alias("_new"), *FEATURES, "churn_probability")
    rows = known.unionByName(new)
    return (drift.feature_drift(rows, [*churn.NUMERIC, "churn_probability"], "_new", threshold)
            .unionByName(drift.category_drift(rows, churn.CATEGORICAL, "_new", threshold), allowMissingColumns=True)
            .withColumnsRenamed({"scoring_rows": "new_rows", "scoring_mean": "new_mean"}))
