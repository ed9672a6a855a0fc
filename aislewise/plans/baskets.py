"""Products often bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(lines: DataFrame, products: DataFrame, min_share: float = 0.001) -> DataFrame:
    """One row per ordered pair of products found together in at least ``min_share`` of all
    baskets, with the number of such baskets, confidence and lift.

    A pair cannot be more frequent than either of its products, so baskets are first reduced
    to products that reach the share themselves. There are at most (mean basket size /
    ``min_share``) of these whatever the number of lines, which bounds the broadcast and the
    pairs of a basket.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    total = baskets.select("order_id").distinct().count()
    often = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") / F.lit(max(total, 1)) >= min_share))
    reduced = baskets.join(F.broadcast(often.select("product_id")), "product_id")
    held = reduced.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("ids"))
    pair = "flatten(transform(ids, (a, i) -> transform(slice(ids, i + 2, size(ids)), b -> struct(a, b))))"
    counted = (held.select(F.inline(F.expr(pair)).alias("a", "b")).groupBy("a", "b")
               .agg(F.count(F.lit(1)).alias("baskets_together"))
               .where(F.col("baskets_together") / F.lit(max(total, 1)) >= min_share))
    both = counted.selectExpr("a AS product_id", "b AS other_product_id", "baskets_together").unionByName(
        counted.selectExpr("b AS product_id", "a AS other_product_id", "baskets_together"))
    named = often.join(products.select("product_id", "product_name"), "product_id", "left")
    other = named.select(*[F.col(c).alias(f"other_{c}") for c in named.columns])
    return both.join(named, "product_id").join(other, "other_product_id").select(
        "product_id", "other_product_id", "product_name", "other_product_name", "baskets_together",
        (F.col("baskets_together") / F.col("n")).alias("confidence"),
        (F.col("baskets_together") * F.lit(total) / (F.col("n") * F.col("other_n"))).alias("lift"))
