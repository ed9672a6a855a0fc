"""Missing order dates estimated from the shopper's other orders.

Counting the day gaps from the nearest dated order before, or back from the nearest one after,
gives the expected day. Gaps are approximate and capped, so the estimate is the closest day that
falls on the order's known weekday and keeps the shopper's orders in sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def completed_dates(orders: DataFrame, order_dates: DataFrame) -> DataFrame:
    """One row per order with its date, known or ``estimated``.

    Both are NULL where no day fits, as for shoppers without any dated order. Repeated rows of
    ``order_dates`` are copies. Windows hold the orders of one shopper.
    """
    known = order_dates.groupBy("order_id").agg(F.max("order_date").alias("known"))
    latest = order_dates.agg(F.max("order_date").alias("latest"))  # one row
    orders_of = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    gaps = orders.select("order_id", "user_id", "order_number", "order_dow", "days_since_prior_order").join(
        known, "order_id", "left").withColumns({
            # days since the first order, and how many gaps up to here are unknown
            "day": F.sum(F.coalesce("days_since_prior_order", F.lit(0.0))).over(orders_of).cast("int"),
            "unknown": F.count_if(F.col("days_since_prior_order").isNull()).over(orders_of)})
    dated = F.when(F.col("known").isNotNull(), F.struct("known", "day", "unknown"))
    near = gaps.withColumns({
        "e": F.last(dated, ignorenulls=True).over(orders_of.rowsBetween(Window.unboundedPreceding, -1)),
        "l": F.first(dated, ignorenulls=True).over(orders_of.rowsBetween(1, Window.unboundedFollowing))}).join(F.broadcast(latest))
    expected = F.coalesce(F.when(F.col("e.unknown") == F.col("unknown"), F.expr("date_add(e.known, day - e.day)")),
                          F.when(F.col("l.unknown") == F.col("unknown"), F.expr("date_sub(l.known, l.day - day)")))
    last = F.least("l.known", "latest")
    # the nearest day in range, then the nearest of the right weekday at or before and after it
    bounded = near.withColumns({"expected": expected, "last": last}).withColumn(
        "near", F.when(F.col("expected").isNotNull(), F.least(F.greatest("expected", "e.known"), "last")))
    ahead = "pmod(order_dow - (dayofweek(near) - 1), 7)"
    before, after = F.expr(f"date_sub(near, pmod(7 - {ahead}, 7))"), F.expr(f"date_add(near, {ahead})")
    fits = [F.when((day <= F.col("last")) & (F.col("e").isNull() | (day >= F.col("e.known"))),
                   F.struct(F.abs(F.date_diff(day, "expected")).alias("off"), day.alias("day"))) for day in (before, after)]
    return bounded.withColumn("best", F.least(*fits)["day"]).select(
        "order_id", "user_id", F.coalesce("known", "best").alias("order_date"),
        F.when(F.col("known").isNotNull(), False).when(F.col("best").isNotNull(), True).alias("estimated"))
