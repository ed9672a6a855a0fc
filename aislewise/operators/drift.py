"""How far the distribution of features differs between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.sources.stage import checkpointed


def feature_drift(rows: DataFrame, features: list[str], is_scoring: str, threshold: float = 0.1,
                  ranges: int = 1024) -> DataFrame:
    """Per feature: values and means on both sides (``is_scoring`` is a boolean column), and
    ``drift``, the largest difference between the two cumulative distributions.

    Values are counted before anything is ordered, and the counts are stored, as several steps
    read them: ``rows`` is computed once. To sum the counts in order without one
    task per feature, each feature's span is cut into ``ranges`` equal parts: the parts are
    summed first, and the values within each part on their own. NaN counts as missing.
    """
    doubles = rows.select(F.col(is_scoring).alias("scoring"),
                          *[F.col(c).cast("double").alias(c) for c in features])
    counts = checkpointed(doubles.unpivot(["scoring"], features, "feature_name", "v")
                          .where(F.col("v").isNotNull() & ~F.isnan("v"))
                          .groupBy("feature_name", "v").agg(F.count_if(~F.col("scoring")).alias("t"),
                                                            F.count_if("scoring").alias("s")))
    totals = counts.groupBy("feature_name").agg(
        F.sum("t").alias("training_rows"), F.sum("s").alias("scoring_rows"), F.min("v").alias("low"),
        F.max("v").alias("high"),
        F.try_divide(F.sum(F.col("v") * F.col("t")), F.sum("t")).alias("training_mean"),
        F.try_divide(F.sum(F.col("v") * F.col("s")), F.sum("s")).alias("scoring_mean"))
    share = F.coalesce(F.try_divide(F.col("v") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
    placed = counts.join(F.broadcast(totals), "feature_name").withColumn("range", F.floor(share * ranges))
    earlier = Window.partitionBy("feature_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("feature_name", "range").agg(F.sum("t").alias("t"), F.sum("s").alias("s"))
              .select("feature_name", "range", F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("t0"),
                      F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("s0")))
    within = Window.partitionBy("feature_name", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    gaps = placed.join(before, ["feature_name", "range"]).select("feature_name", F.abs(
        F.try_divide(F.col("t0") + F.sum("t").over(within), "training_rows")
        - F.try_divide(F.col("s0") + F.sum("s").over(within), "scoring_rows")).alias("gap"))
    names = rows.sparkSession.createDataFrame([(c,) for c in features], "feature_name string")
    return (names.join(totals, "feature_name", "left")
            .join(gaps.groupBy("feature_name").agg(F.max("gap").alias("drift")), "feature_name", "left")
            .select("feature_name", *[F.coalesce(c, F.lit(0)).alias(c)
                                      for c in ("training_rows", "scoring_rows")],
                    "training_mean", "scoring_mean", "drift", (F.col("drift") > threshold).alias("drifted")))


def category_drift(rows: DataFrame, features: list[str], is_scoring: str, threshold: float = 0.1) -> DataFrame:
    """Per categorical feature: values on both sides (``is_scoring`` is a boolean column), and
    ``drift``, half the summed differences between the two sides' shares of each value: 0 for equal
    shares, 1 where no value is on both sides, NULL if a side has no value. NULLs are left out."""
    texts = rows.select(F.col(is_scoring).alias("scoring"), *[F.col(c).cast("string").alias(c) for c in features])
    counts = (texts.unpivot(["scoring"], features, "feature_name", "v").where(F.col("v").isNotNull())
              .groupBy("feature_name", "v").agg(F.count_if(~F.col("scoring")).alias("t"),
                                                F.count_if("scoring").alias("s")))
    totals = counts.groupBy("feature_name").agg(F.sum("t").alias("training_rows"), F.sum("s").alias("scoring_rows"))
    gaps = counts.join(F.broadcast(totals), "feature_name").select("feature_name", F.abs(
        F.try_divide("t", "training_rows") - F.try_divide("s", "scoring_rows")).alias("gap"))
    names = rows.sparkSession.createDataFrame([(c,) for c in features], "feature_name string")
    return (names.join(totals, "feature_name", "left")
            .join(gaps.groupBy("feature_name").agg((F.sum("gap") / 2).alias("drift")), "feature_name", "left")
            .select("feature_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("training_rows", "scoring_rows")],
                    "drift", (F.col("drift") > threshold).alias("drifted")))
