"""Random-forest pipelines that carry their own label decoding.

A fitted model is a ``PipelineModel`` whose last stage is an ``IndexToString`` built from the
fitted label indexer, so a stored model can decode its predictions and locate the
probability of any class with nothing but its own files.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_TREES = 20
MAX_DEPTH = 5


def random_forest(seed: int, label: str = "label", features: str = "features",
                  num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> RandomForestClassifier:
    """Forest of ``num_trees`` trees of depth ``max_depth`` (32 bins, Gini, bootstrap), seeded."""
    return RandomForestClassifier(labelCol=label, featuresCol=features, numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed)


def label_indexer(label_source: str, label: str = "label") -> StringIndexer:
    """Index the target by descending frequency (0.0 the majority), ties alphabetical."""
    return StringIndexer(inputCol=label_source, outputCol=label, stringOrderType="frequencyDesc")


def fit_with_decoder(stages: list, df: DataFrame, decoded: str) -> PipelineModel:
    """Fit ``stages`` on ``df`` and append an ``IndexToString`` of ``prediction`` to ``decoded``."""
    fitted = Pipeline(stages=stages).fit(df)
    labels = class_labels(fitted)
    for stage in fitted.stages:  # a label that only later rows have must not fail them
        if isinstance(stage, StringIndexerModel) and list(stage.labelsArray[0]) == labels:
            stage.setHandleInvalid("keep")
    decoder = IndexToString(inputCol="prediction", outputCol=decoded, labels=labels)
    return PipelineModel(stages=[*fitted.stages, decoder])


def class_labels(model: PipelineModel, label: str = "label") -> list[str]:
    """The class names in index order, read from the fitted label indexer."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.getOutputCol() == label:
            return list(stage.labelsArray[0])
        if isinstance(stage, IndexToString):
            return list(stage.getLabels())
    raise ValueError("model has no label indexer")


def known_label(model: PipelineModel, label: str = "label") -> Column:
    """The label's index; NULL for a value that the model was not fitted on."""
    return F.when(F.col(label) < len(class_labels(model)), F.col(label))


def probability_of(model: PipelineModel, value: str, probability: str = "probability") -> Column:
    """Column with the model's probability of class ``value`` (0 if it never saw it)."""
    labels = class_labels(model)
    if value not in labels:
        return F.lit(0.0)
    return vector_to_array(probability)[labels.index(value)]
