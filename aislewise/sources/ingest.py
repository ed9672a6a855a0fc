"""Order-line ingest: type the raw line files, check each line, quarantine bad or repeated lines.

Every input line gets a status:

* ``orphan_order``    -- its order_id matches no order;
* ``unknown_product`` -- otherwise, its product_id matches no product;
* ``ok`` / ``repeat`` -- otherwise, among lines of one source equal in all four columns
  (NULL equal to NULL) exactly one is ``ok`` and the rest are ``repeat``.

Plan shape: identical lines are first counted with a map-side-combined aggregate, so a
group of copies -- however large -- collapses before any shuffle, and the order and product
checks run on distinct lines only. The output then restores one row per input line: each
group yields its first copy, and its remaining copies are produced in chunks of at most
``chunk`` rows that are spread over tasks before they are expanded, so no single task has
to generate a huge group alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import hottest, join_salting_hot_keys

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]
STATUS_COLUMNS = ["source", *LINE_COLUMNS, "status"]


def line_status(sources: dict[str, DataFrame], orders: DataFrame, products: DataFrame,
                chunk: int = 10000, spread: int | None = None, hot_products: int = 64) -> DataFrame:
    """One row per input line of every source with ``source``, the four columns and ``status``.

    ``spread`` is the number of tasks the repeat chunks are dealt over (the session's
    shuffle partitions by default). It is an explicit count, so adaptive execution keeps
    it instead of merging the small chunk rows back into one task.
    """
    if spread is None:
        spread = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("source"), *LINE_COLUMNS) for name, df in sources.items()])
    groups = tagged.groupBy("source", *LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    known_orders = orders.select("order_id", F.lit(True).alias("_order_ok"))
    known_products = products.select("product_id", F.lit(True).alias("_product_ok"))
    # The products with the most lines, counted from a scan of product_id alone, are salted
    # in the product check so none of them has all its lines checked in one task.
    line_counts = tagged.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    hot = hottest(line_counts, ["product_id"], "_lines", hot_products)
    checked = join_salting_hot_keys(groups.join(known_orders, "order_id", "left"),
                                    known_products, ["product_id"], hot, how="left")

    def status(valid: str):
        return (F.when(F.col("_order_ok").isNull(), "orphan_order")
                .when(F.col("_product_ok").isNull(), "unknown_product")
                .otherwise(valid))

    # Piece 0 of a group holds its first copy and up to chunk - 1 repeats; larger groups get
    # further pieces of up to chunk repeats each.
    pieces = checked.select(
        "source", *LINE_COLUMNS, status("ok").alias("_first"), status("repeat").alias("_rest"),
        "_copies",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk)))
        .alias("_piece"),
    ).withColumn("_size", F.least(F.lit(chunk).cast("long"), F.col("_copies") - F.col("_piece") * chunk))
    # Both branches split on the generated piece number, which Catalyst cannot push below
    # the generator, so the aggregate and the checks are planned once and their exchanges
    # reused by the second branch.
    local = pieces.where(F.col("_piece") == 0).select(
        "source", *LINE_COLUMNS, "_first", "_rest",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_size") - 1)).alias("_pos"),
    ).select("source", *LINE_COLUMNS,
             F.when(F.col("_pos") == 0, F.col("_first")).otherwise(F.col("_rest")).alias("status"))
    spread_out = (
        pieces.where(F.col("_piece") > 0)
        .repartition(spread, "source", "order_id", "product_id", "_piece")
        .select("source", *LINE_COLUMNS,
                F.explode(F.array_repeat(F.col("_rest"), F.col("_size").cast("int"))).alias("status"))
    )
    return local.unionByName(spread_out).select(*STATUS_COLUMNS)


def clean_lines(status: DataFrame, source: str) -> DataFrame:
    """The ``ok`` lines of one source with the four typed line columns."""
    return status.where((F.col("source") == source) & (F.col("status") == "ok")).select(*LINE_COLUMNS)


def quarantined_lines(status: DataFrame) -> DataFrame:
    """Every line that is not ``ok``, with its source and status."""
    return status.where(F.col("status") != "ok")
