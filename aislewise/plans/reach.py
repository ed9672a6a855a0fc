"""How many different shoppers an aisle reached over any span of weeks.

Distinct shoppers of several weeks are not the sum of the weeks' shoppers. Each aisle and week is
therefore summed up in a HyperLogLog sketch of at most a few kilobytes. Sketches of weeks merge
into the sketch of their span, so the order lines are read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.joins import join_salting_hot_keys
from aislewise.plans.inventory import busiest_products, order_weeks

SKETCH_SIZE = 12  # 4,096 registers: a standard error of 1.6 %


def weekly_shoppers(lines: DataFrame, orders: DataFrame, order_dates: DataFrame, products: DataFrame) -> DataFrame:
    """One row (``aisle_id``, ``week_start``, ``sketch``) per aisle and week with a line. Lines
    without a dated order or an aisle do not count."""
    dated = order_weeks(orders, order_dates).join(orders.select("order_id", "user_id"), "order_id")
    bought = lines.select("order_id", "product_id").join(dated.select("order_id", "user_id", "week_start"), "order_id")
    placed = products.where("aisle_id IS NOT NULL").select("product_id", "aisle_id")
    return join_salting_hot_keys(bought, placed, ["product_id"], busiest_products(lines)).groupBy("aisle_id", "week_start").agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("sketch"))


def shoppers_reached(weekly: DataFrame, spans: list[int]) -> DataFrame:
    """Per aisle, week and span, the estimated number of different shoppers in the span's weeks up to
    that one. An aisle's window holds one sketch per week."""
    days = F.unix_date("week_start")
    counts = []
    for weeks in spans:
        span = Window.partitionBy("aisle_id").orderBy(days).rangeBetween(-7 * (weeks - 1), 0)
        counts.append(F.struct(F.lit(weeks).alias("span_weeks"),
                               F.hll_sketch_estimate(F.hll_union_agg("sketch").over(span)).alias("shoppers")))
    return weekly.select("aisle_id", "week_start", F.array(*counts).alias("counts")).select(
        "aisle_id", "week_start", F.inline("counts"))
