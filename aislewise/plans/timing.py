"""How long shoppers wait before they order again.

A Kaplan-Meier estimate: gaps whose end is not known yet still count as long as they are known
to have lasted, so recent shoppers do not make the waits look shorter than they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 30  # the export records longer gaps as 30 days


def order_days(order_dates: DataFrame) -> DataFrame:
    """One row (``order_id``, ``order_date``) per dated order; repeated rows are copies."""
    return order_dates.where("order_date IS NOT NULL").groupBy("order_id").agg(F.max("order_date").alias("order_date"))


def order_gaps(orders: DataFrame, order_dates: DataFrame) -> DataFrame:
    """One row per gap after an order: ``after_order`` (that order's number), ``day`` (how long the
    gap is known to have lasted, at most 30) and ``ended`` (whether it ended on that day).

    After a shopper's latest order the gap is open until the latest date of the export. It is left
    out if that order has no date, as is any gap of unknown length.
    """
    between = orders.where("order_number > 1 AND days_since_prior_order IS NOT NULL").select(
        (F.col("order_number") - 1).alias("after_order"), F.col("days_since_prior_order").cast("int").alias("day"))
    last = orders.groupBy("user_id").agg(F.max(F.struct("order_number", "order_id")).alias("o")).select("o.*")
    export = order_dates.agg(F.max("order_date").alias("export"))  # one row
    waiting = last.join(order_days(order_dates), "order_id").join(F.broadcast(export)).select(
        F.col("order_number").alias("after_order"), F.date_diff("export", "order_date").alias("day"))
    return between.withColumn("ended", F.col("day") < LONGEST).unionByName(
        waiting.withColumn("ended", F.lit(False))).withColumn("day", F.least("day", F.lit(LONGEST)))


def next_order_timing(orders: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Per order number and day after it, 0 to 29: the gaps that lasted at least so long
    (``at_risk``), those that ended on that day (``ordered``) and the estimated share of
    shoppers ``still_waiting`` at its end.

    Gaps are first counted by order number and length, at most 31 rows an order number, so the
    windows stay small however many orders there are.
    """
    counts = order_gaps(orders, order_dates).groupBy("after_order", "day").agg(
        F.count(F.lit(1)).alias("gaps"), F.count_if("ended").alias("ordered"))
    grid = counts.select("after_order").distinct().select(
        "after_order", F.explode(F.sequence(F.lit(0), F.lit(LONGEST))).alias("day"))
    days = Window.partitionBy("after_order").orderBy("day")
    later = days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = grid.join(counts, ["after_order", "day"], "left").fillna(0).withColumn("at_risk", F.sum("gaps").over(later))
    shares = F.collect_list(1 - F.col("ordered") / F.col("at_risk")).over(days)
    return filled.where(f"day < {LONGEST} AND at_risk > 0").select(
        "after_order", "day", "at_risk", "ordered",
        F.aggregate(shares, F.lit(1.0), lambda product, share: product * share).alias("still_waiting"))
