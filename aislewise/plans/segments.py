"""Shoppers grouped by their buying habits into as many segments as the data show."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.sources.stage import checkpointed

HABITS = ["orders", "days_between", "basket_size", "reorder_share"]


def shopper_habits(orders: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """One row per shopper of ``orders``: number of orders, mean days between them, products per
    order and share of reordered lines. A value without data is NULL; repeated lines count once."""
    once = prior_lines.groupBy("order_id", "product_id").agg(F.max("reordered").alias("reordered"))
    baskets = once.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"), F.sum("reordered").alias("again"),
                                           F.count("reordered").alias("known"))
    return orders.join(baskets, "order_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("days_since_prior_order").alias("days_between"),
        F.avg("size").alias("basket_size"), F.try_divide(F.sum("again"), F.sum("known")).alias("reorder_share"))


def _scaled(habits: DataFrame) -> DataFrame:
    """``habits`` with the vector of the four values in standard deviations from their means."""
    stats = habits.agg(*[f(c).alias(f"{n}_{c}") for c in HABITS for n, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    values = [F.coalesce((F.col(c) - stats[f"mean_{c}"]) / stats[f"std_{c}"] if stats[f"std_{c}"] else F.lit(0.0), F.lit(0.0))
              .alias(f"z_{c}") for c in HABITS]
    return VectorAssembler(inputCols=[f"z_{c}" for c in HABITS], outputCol="features").transform(habits.select("*", *values))


def shopper_segments(habits: DataFrame, fewest: int = 2, most: int = 8, seed: int = 7,
                     starts: int = 2) -> tuple[DataFrame, list[tuple[int, float]]]:
    """``habits`` with ``segment`` (from 1, largest first), and the mean silhouette of each number of
    segments from ``fewest`` to ``most``; the number with the highest one is used.

    Shoppers are dealt and sorted by id before the fit, so a rerun or another partitioning of
    the input starts from the same centres. Each number is fitted from ``starts`` sets of
    starting centres and the tightest fit counts. Numbers that leave a segment empty are
    passed over; too few different shoppers form a single segment.
    """
    spark = habits.sparkSession
    dealt = _scaled(habits).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id")
    rows = checkpointed(dealt.sortWithinPartitions("user_id")).persist()
    different = rows.select("features").distinct().limit(most + 1).count()
    tried, best = [], None
    for k in range(fewest, min(most, different) + 1):
        fits = [KMeans(k=k, seed=seed + s, maxIter=100, tol=1e-4).fit(rows) for s in range(starts)]
        model = min(fits, key=lambda m: m.summary.trainingCost)
        if len(model.clusterCenters()) < k or 0 in model.summary.clusterSizes:
            continue
        score = ClusteringEvaluator().evaluate(model.transform(rows))
        tried.append((k, score))
        if best is None or score > best[0]:
            best = score, model
    if best is None:
        found = rows.withColumn("segment", F.lit(1))
    else:
        sizes = best[1].summary.clusterSizes
        order = sorted(range(len(sizes)), key=lambda c: (-sizes[c], tuple(best[1].clusterCenters()[c])))
        number = F.element_at(F.array(*[F.lit(order.index(c) + 1) for c in range(len(sizes))]), F.col("prediction") + 1)
        found = best[1].transform(rows).withColumn("segment", number)
    rows.unpersist()
    return found.select("user_id", *HABITS, "segment"), tried
