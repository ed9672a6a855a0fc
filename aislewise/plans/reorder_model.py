"""The reorder classifier: a seeded forest over the ten candidate features.

The training set is split by a seeded hash of (user_id, product_id) -- 60% fitted, 40% held
out -- so the split repeats on every run and partitioning. The stored model is a pipeline of
the feature assembler, the label indexer (0.0 the more frequent ``reordered`` value), the
forest and a decoder back to the 0/1 flag.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators import models, sampling
from aislewise.plans.reorder import FEATURES, KEY

SPLIT_SEED = 1
FOREST_SEED = 1
WEIGHTS = {"fit": 0.6, "holdout": 0.4}
POSITIVE = "1"


def assembler() -> VectorAssembler:
    # NULL features become NaN instead of failing a scoring batch; fitting uses complete rows.
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")


def split(training_rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Training rows labelled ``fit`` or ``holdout`` by a seeded hash of the key."""
    return sampling.split_by_key(training_rows, KEY, WEIGHTS, seed, split_col="part")


def _complete() -> Column:
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    return ok


def incomplete(rows: DataFrame) -> DataFrame:
    """Rows with a missing feature, which fitting leaves out."""
    return rows.where(~_complete())


def fit(fit_rows: DataFrame, seed: int = FOREST_SEED) -> PipelineModel:
    """Fit assembler, label indexer, forest and decoder on rows with every feature present."""
    stages = [assembler(), models.label_indexer("reordered"), models.random_forest(seed)]
    rows = fit_rows.where(_complete()).withColumn("reordered", F.col("reordered").cast("string"))
    return models.fit_with_decoder(stages, rows, "predicted_reordered")


def holdout_predictions(model: PipelineModel, holdout_rows: DataFrame) -> DataFrame:
    """Per held-out row: key, reordered, reorder_probability, prediction, predicted_reordered."""
    scored = model.transform(holdout_rows)
    return scored.select(
        *KEY, "reordered",
        models.probability_of(model, POSITIVE).alias("reorder_probability"),
        "prediction",
        F.col("predicted_reordered").cast("int").alias("predicted_reordered"),
    )


def predict(model: PipelineModel, scoring_rows: DataFrame) -> DataFrame:
    """Exactly one row per scoring row, selected from the scored frame itself."""
    scored = model.transform(scoring_rows)
    return scored.select(
        *KEY, "prediction",
        F.col("predicted_reordered").cast("int").alias("predicted_reordered"),
        models.probability_of(model, POSITIVE).alias("reorder_probability"),
    )


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    """The bare forest inside a fitted reorder pipeline."""
    for stage in model.stages:
        if isinstance(stage, RandomForestClassificationModel):
            return stage
    raise ValueError("pipeline holds no forest")


def compare_forests(forest: RandomForestClassificationModel, other: RandomForestClassificationModel,
                    rows: DataFrame, positive_index: int | None) -> DataFrame:
    """Score ``rows`` with two forests in one pass over a feature vector built once: per
    row the key and each forest's prediction and probability of the positive class (0 if
    ``positive_index`` is None: the forests never saw it)."""
    positive = F.lit(0.0) if positive_index is None else vector_to_array("probability")[positive_index]
    first = forest.transform(assembler().transform(rows)).select(
        *KEY, "features",
        F.col("prediction").alias("prediction_before"),
        positive.alias("probability_before"))
    second = other.transform(first)
    return second.select(
        *KEY, "prediction_before", F.col("prediction").alias("prediction_after"),
        "probability_before",
        positive.alias("probability_after"))
