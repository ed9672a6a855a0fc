"""Products that shoppers tend to buy in later orders after certain others.

Patterns grow by one product at a time. For each shopper that follows a pattern only the earliest
order that completes it is kept: whatever can follow the pattern at all can follow it from there.
A pattern with too few followers is dropped before it grows, as longer ones cannot have more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import dealt_for
from aislewise.plans.reorder import checkpointed


def purchase_sequences(lines: DataFrame, orders: DataFrame, min_share: float = 0.2, longest: int = 3) -> DataFrame:
    """One row per list of 2 to ``longest`` different products that at least ``min_share`` of all
    shoppers bought in this sequence, each in a later order than the one before, with its number
    of followers and their share among the followers of the pattern without its last product.

    Only products that this share of shoppers bought take part: at most the mean number of
    products per shopper divided by ``min_share``, however large the catalogue is. A product with
    fewer lines than that share cannot be one of them, so its lines are left out before any join.
    The lists of products and patterns left are short for the same reason, and are broadcast.
    """
    shoppers = orders.join(lines.select("order_id").distinct(), "order_id", "left_semi").select("user_id").distinct()
    total = max(1, shoppers.count())

    def frequent(counts: DataFrame, count: str = "shoppers") -> DataFrame:
        return counts.where(F.col(count) / total >= min_share)

    able = checkpointed(frequent(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")), "lines"))
    line_count = able.agg(F.sum("lines")).first()[0] or 0
    numbered = dealt_for(orders.select("order_id", "user_id", "order_number"), ["order_id"], line_count)
    history = checkpointed(
        lines.select("order_id", "product_id").join(F.broadcast(able), "product_id", "left_semi").join(numbered, "order_id")
        .groupBy("user_id", "product_id").agg(F.collect_set("order_number").alias("orders")))
    often = frequent(history.groupBy("product_id").agg(F.count(F.lit(1)).alias("shoppers")))
    bought = checkpointed(history.join(F.broadcast(often), "product_id").select(
        "user_id", F.col("product_id").alias("next"), "orders", "shoppers"))
    followed = bought.select("user_id", F.array("next").alias("products"), F.array_min("orders").alias("at"),
                             F.col("shoppers").alias("before"))
    found = []
    for _ in range(longest - 1):
        later = F.array_min(F.filter("orders", lambda n: n > F.col("at")))
        grown = followed.join(bought.drop("shoppers"), "user_id").where(~F.array_contains("products", F.col("next"))).select(
            "user_id", F.concat("products", F.array("next")).alias("products"), later.alias("at"), "before").where("at IS NOT NULL")
        grown = checkpointed(grown)
        patterns = checkpointed(frequent(grown.groupBy("products", "before").agg(F.count(F.lit(1)).alias("shoppers"))))
        found.append(patterns.select("products", "shoppers", (F.col("shoppers") / F.col("before")).alias("confidence")))
        followed = grown.drop("before").join(
            F.broadcast(patterns.select("products", F.col("shoppers").alias("before"))), "products")
    return reduce(DataFrame.unionByName, found)
