"""Compare churn classifiers by cross-validation and fit the best one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators import models, sampling
from aislewise.plans import churn

FOLDS = 3


@dataclass(frozen=True)
class Candidate:
    model: str
    settings: str
    classifier: Estimator


def candidates(seed: int = churn.FOREST_SEED) -> list[Candidate]:
    """The churn job's own forest, a larger one, a logistic regression and boosted trees."""
    return [
        Candidate("random_forest", f"trees={models.NUM_TREES} depth={models.MAX_DEPTH}",
                  models.random_forest(seed)),
        Candidate("random_forest", "trees=50 depth=8", models.random_forest(seed, num_trees=50, max_depth=8)),
        Candidate("logistic_regression", "regularisation=0.01", LogisticRegression(regParam=0.01)),
        Candidate("boosted_trees", "rounds=10 depth=3", GBTClassifier(maxIter=10, maxDepth=3, seed=seed)),
    ]


def fit(candidate: Candidate, rows: DataFrame) -> PipelineModel:
    """Encoders, label index and the candidate's classifier, all fitted on ``rows``."""
    stages = [*churn.pipeline_stages()[:-1], candidate.classifier]
    return models.fit_with_decoder(stages, churn.text_categoricals(rows), "predicted_label")


def accuracy(model: PipelineModel, rows: DataFrame) -> float | None:
    """Share of rows whose decoded prediction is their ``Churn`` value; None without rows."""
    correct = (F.col("predicted_label") == F.col(churn.LABEL_SOURCE)).cast("double")
    return model.transform(churn.text_categoricals(rows)).agg(F.avg(correct)).first()[0]


def cross_validate(candidate: Candidate, training: DataFrame, folds: int = FOLDS, seed: int = 7) -> float:
    """Accuracy averaged over ``folds`` parts, each judged by a model of the other rows."""
    parts = sampling.split_by_key(training, churn.PREPARED_COLUMNS, {str(k): 1.0 for k in range(folds)}, seed,
                                  "_fold")
    found = []
    for k in range(folds):
        fitted = fit(candidate, parts.where(F.col("_fold") != str(k)).drop("_fold"))
        found.append(accuracy(fitted, parts.where(F.col("_fold") == str(k))))
    found = [a for a in found if a is not None]
    return sum(found) / len(found)
