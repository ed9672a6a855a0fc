"""Each product's sales figure for the coming calendar week.

The figure of all products together is carried on by part of its latest change, and each product
gets its share of it. Shares are smoothed exponentially: a week counts ``fade`` times as much as
the week after it. Smoothing by shares lets a product with few sales follow the season of the
whole shop. Written as weighted sums, it needs one aggregate per product and no running state.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.plans.inventory import order_weeks

WEEK = datetime.timedelta(days=7)


def _shop_forecasts(totals: list[float], fade: float, carry: float, targets: range) -> dict[int, float]:
    """Per target week, the forecast for the shop divided by its smoothed past; ``totals`` are its
    figures from week 0."""
    past, forecasts = 0.0, {}
    for week in range(targets.stop):
        if week in targets:
            last, before = totals[week - 1] if week else 0.0, totals[week - 2] if week > 1 else 0.0
            forecasts[week] = max(0.0, last + carry * (last - before)) / past if past > 0 else 0.0
        past = fade * past + (totals[week] if week < len(totals) else 0.0)
    return forecasts


def weekly_sales_forecast(lines: DataFrame, orders: DataFrame, order_dates: DataFrame, dims: DataFrame,
                          measure: str = "add_to_cart_order", fade: float = 0.9, carry: float = 0.8,
                          tested_weeks: int = 12) -> DataFrame:
    """One row per product with a line in a complete week: the forecast for the week that starts on
    ``week_start``, the figure of the week before, and the mean absolute error over the last
    ``tested_weeks`` weeks of forecasts made from earlier weeks only (``forecast_error``) and of
    repeating the week before (``repeat_error``).

    A week is complete if its Saturday is not after the latest order date. Weeks without lines
    count 0, also before a product's first sale. Only the shop's own figure per week comes to
    the driver, one number for each week of the calendar.
    """
    known = dims.where("aisle IS NOT NULL AND department IS NOT NULL").select("product_id")
    latest = order_dates.agg(F.max("order_date")).first()[0]
    # the Sunday after the last Saturday that is not after the latest date
    coming = latest - datetime.timedelta(days=(latest.weekday() - 5) % 7 - 1) if latest else datetime.date(1970, 1, 4)
    weekly = (lines.select("order_id", "product_id", measure).join(order_weeks(orders, order_dates), "order_id")
              .where(F.col("week_start") < F.lit(coming))
              .groupBy("product_id", "week_start").agg(F.coalesce(F.sum(measure), F.lit(0)).cast("double").alias("sales"))
              .join(known, "product_id"))
    found = {r["week_start"]: r["sales"] for r in weekly.groupBy("week_start").agg(F.sum("sales").alias("sales")).collect()}
    first = min(found, default=coming)
    count = (coming - first) // WEEK
    totals = [found.get(first + k * WEEK, 0.0) for k in range(count)]
    shop = _shop_forecasts(totals, fade, carry, range(max(0, count - tested_weeks), count + 1))

    week = F.date_diff("week_start", F.lit(first)) / 7
    rows = weekly.withColumn("week", week.cast("int"))

    def figure(k: int):
        return F.sum(F.when(F.col("week") == k, F.col("sales")).otherwise(0.0))

    def forecast(k: int):
        return F.sum(F.when(F.col("week") < k, F.col("sales") * F.pow(F.lit(fade), k - 1 - F.col("week"))).otherwise(0.0)) * shop[k]

    tested = [k for k in shop if k < count]
    sums = rows.groupBy("product_id").agg(
        *[figure(k).alias(f"was_{k}") for k in range(count - len(tested) - 1, count)],
        *[forecast(k).alias(f"said_{k}") for k in shop])

    def error(guess: str):
        misses = [F.abs(F.col(f"was_{k}") - F.col(guess.format(k if "said" in guess else k - 1))) for k in tested]
        return sum(misses, F.lit(0.0)) / max(1, len(tested))

    return sums.select("product_id", F.lit(coming).alias("week_start"), F.col(f"was_{count - 1}").alias("last_week_sales"),
                       F.col(f"said_{count}").alias("forecast_sales"), error("said_{}").alias("forecast_error"),
                       error("was_{}").alias("repeat_error"))
