"""Classification metrics as distributed aggregates over (label, prediction) rows.

Only the confusion counts -- one row per (label, prediction) pair -- are combined after the
first aggregate, so the metrics cost one pass over the scored rows at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n_rows`` and ``accuracy``, the share of rows whose prediction equals the label."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.avg(F.coalesce(hit, F.lit(0.0))).alias("accuracy"))


def classification_metrics(df: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """One row: ``n_rows``, ``accuracy``, ``weighted_f1`` (per-class F1 weighted by the
    class's share of rows) and ``test_error`` = 1 - weighted_f1. A precision or recall
    with a zero denominator counts as 0; a NULL label or prediction never matches."""
    cm = df.select(F.col(label).cast("double").alias("y"),
                   F.col(prediction).cast("double").alias("p")).groupBy("y", "p").count()
    match = F.col("y").eqNullSafe(F.col("p")) & F.col("y").isNotNull()
    per_true = cm.groupBy("y").agg(
        F.sum("count").alias("n_true"),
        F.sum(F.when(match, F.col("count")).otherwise(0)).alias("tp"))
    per_pred = cm.where(F.col("p").isNotNull()).groupBy(F.col("p").alias("y")).agg(
        F.sum("count").alias("n_pred"))
    per_class = per_true.join(per_pred, "y", "left")
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_true")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    total = F.sum("n_true")
    return per_class.agg(
        total.cast("long").alias("n_rows"),
        F.try_divide(F.sum("tp").cast("double"), total).alias("accuracy"),
        F.try_divide(F.sum(f1 * F.col("n_true")), total.cast("double")).alias("weighted_f1"),
    ).withColumn("test_error", F.lit(1.0) - F.col("weighted_f1"))


def weighted_f1(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``weighted_f1`` and its complement ``test_error``."""
    return classification_metrics(df, label, prediction).select("weighted_f1", "test_error")
