"""Reorder prediction: which previously bought products will be in a shopper's next basket.

History is the prior order lines joined to their orders. Every (user, product) pair in the
history is a candidate, described by ten features at three grains:

=====  ======================  =======  =============================================
 #     feature                 grain    definition
=====  ======================  =======  =============================================
 0     uxp_total_bought        pair     history lines of the pair
 1     Times_Bought_N          pair     same as 0
 2     total_orders            user     highest order_number of the user's history
 3     first_order_number      pair     lowest order_number of the pair
 4     Order_Range_D           pair     total_orders - first_order_number + 1
 5     uxp_reorder_ratio       pair     Times_Bought_N / Order_Range_D
 6     u_total_orders          user     same as 2
 7     u_reordered_ratio       user     highest reordered flag of the user (0 or 1)
 8     p_total_purchases       product  history lines of the product
 9     p_reorder_ratio         product  mean of the product's non-null reordered flags
=====  ======================  =======  =============================================

Plan shape: history is dealt out by user and summed up once per (user, product). In the same
pass every pair gets its user's totals and future order, so no later step brings the pairs of a
user together again. That table (and the small product roll-up) is materialized once -- as a
stage table by the jobs, or a reliable checkpoint -- because several consumers read different
columns of it and Catalyst would otherwise plan a separate history join for each. Product
roll-ups are computed from the pair rows with map-side partial aggregation, so a product in
most baskets never lands on one task; they are joined back last, to the rows of the wanted
future orders alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions import order_span, safe_ratio
from aislewise.operators.joins import dealt_for, join_splitting_hot_keys
from aislewise.sources.stage import shared_folder

# Stores a DataFrame under a name and returns it read back, cutting its lineage.
Materialize = Callable[[DataFrame, str], DataFrame]

FEATURES = [
    "uxp_total_bought", "Times_Bought_N", "total_orders", "first_order_number",
    "Order_Range_D", "uxp_reorder_ratio", "u_total_orders", "u_reordered_ratio",
    "p_total_purchases", "p_reorder_ratio",
]
KEY = ["user_id", "product_id"]
FUTURE_SETS = ["train", "test"]
CANDIDATES_PER_LINE = 20  # about, of a latest basket; only tells how many tasks to use


def purchase_history(prior_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Prior lines with their orders' user and sequence number (inner join on order_id).
    Only prior lines enter features, so the lines of a future order never leak into them."""
    numbered = dealt_for(orders.select("order_id", "user_id", "order_number"), ["order_id"], prior_lines.count())
    return prior_lines.select("order_id", "product_id", "reordered").join(numbered, "order_id", "inner")


def basket_history(prior_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order with prior lines: user, sequence number and highest reordered flag.
    Enough for ``user_features``, and far fewer rows than lines to sort."""
    return prior_lines.groupBy("order_id").agg(F.max("reordered").alias("reordered")).join(
        orders.select("order_id", "user_id", "order_number"), "order_id", "inner")


def pair_stats(history: DataFrame, line_count: int = 0) -> DataFrame:
    """One row per (user, product) with everything the roll-ups need.

    Lines are dealt out by user and sorted once. Partial sums would fold few of them and are
    twice as wide, and later steps that look at all pairs of a user find them in order. ``line_count``,
    about the number of history lines if known, bounds those of a task.
    """
    lines = Window.partitionBy(*KEY).orderBy("order_number")
    every = lines.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_user = history.select(*KEY, "order_number", "reordered").repartition("user_id")
    return dealt_for(by_user, ["user_id"], line_count).select(
        *KEY,
        F.count(F.lit(1)).over(every).alias("n_lines"),
        F.min("order_number").over(every).alias("first_order_number"),
        F.max("order_number").over(every).alias("last_order_number"),
        F.max("reordered").over(every).alias("max_reordered"),
        F.sum("reordered").over(every).alias("sum_reordered"),
        F.count("reordered").over(every).alias("n_reordered"),
        F.row_number().over(lines).alias("_line"),
    ).where("_line = 1").drop("_line")


def checkpointed(df: DataFrame, name: str = "") -> DataFrame:
    """Materialize ``df`` in the session's shared checkpoint folder and cut its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def pairs_with_user(history: DataFrame, orders: DataFrame, user_reorder_rate: bool = False, line_count: int = 0) -> DataFrame:
    """``pair_stats`` with the user's totals, once per future order of the user; ``once`` marks
    one row of each pair. All of it happens where the user's lines are."""
    by_user = Window.partitionBy("user_id")
    reordered = (safe_ratio(F.sum("sum_reordered").over(by_user), F.sum("n_reordered").over(by_user)) if user_reorder_rate
                 else F.max("max_reordered").over(by_user))
    pairs = pair_stats(history, line_count).select(
        *KEY, "n_lines", "first_order_number", "sum_reordered", "n_reordered",
        F.max("last_order_number").over(by_user).alias("u_total_orders"), reordered.alias("u_reordered_ratio"))
    future = future_orders(orders).withColumn("_n", F.row_number().over(by_user.orderBy("order_id")))
    return pairs.join(future, "user_id", "left").withColumn("once", F.coalesce(F.col("_n") == 1, F.lit(True))).drop("_n")


def users_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per user: highest order number."""
    return pairs.groupBy("user_id").agg(F.max("last_order_number").alias("u_total_orders"))


def products_from_pairs(pairs: DataFrame) -> DataFrame:
    # The rate is a ratio of sums, so it equals the mean over lines, not a mean of means.
    return pairs.groupBy("product_id").agg(
        F.sum("n_lines").alias("p_total_purchases"),
        safe_ratio(F.sum("sum_reordered"), F.sum("n_reordered")).alias("p_reorder_ratio"),
    )


def user_features(history: DataFrame) -> DataFrame:
    """Per user: highest order number and highest reordered flag in the history."""
    return history.groupBy("user_id").agg(
        F.max("order_number").alias("u_total_orders"),
        F.max("reordered").alias("u_reordered_ratio"),
    )


def product_features(history: DataFrame) -> DataFrame:
    """Per product: history lines and the share of reordered lines."""
    return history.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("p_total_purchases"),
        F.avg("reordered").alias("p_reorder_ratio"),
    )


def _pair_columns(pairs_with_user_total: DataFrame) -> list:
    total = F.col("total_orders")
    span = order_span(total, F.col("first_order_number"))
    return [
        F.col("n_lines").alias("uxp_total_bought"),
        F.col("n_lines").alias("Times_Bought_N"),
        total.alias("total_orders"),
        F.col("first_order_number"),
        span.alias("Order_Range_D"),
        safe_ratio(F.col("n_lines"), span).alias("uxp_reorder_ratio"),
    ]


def user_product_features(history: DataFrame, materialize: Materialize = checkpointed, line_count: int = 0) -> DataFrame:
    """Per (user, product): purchases, first purchase, orders since then and the rate."""
    pairs = materialize(pair_stats(history, line_count), "pair_stats")
    totals = dealt_for(users_from_pairs(pairs).select("user_id", F.col("u_total_orders").alias("total_orders")),
                       ["user_id"], line_count)
    joined = pairs.join(totals, "user_id", "inner")
    return joined.select(*KEY, *_pair_columns(joined))


def first_purchases_with_user_total(history: DataFrame,
                                    materialize: Materialize = checkpointed, line_count: int = 0) -> DataFrame:
    """Each (user, product) first purchase, right-joined to the user's total order count."""
    pairs = materialize(pair_stats(history, line_count), "pair_stats")
    totals = dealt_for(users_from_pairs(pairs).select("user_id", F.col("u_total_orders").alias("total_orders")),
                       ["user_id"], line_count)
    firsts = pairs.select(*KEY, "first_order_number")
    return totals.join(firsts, "user_id", "right").select(
        "user_id", "product_id", "first_order_number", "total_orders")


def future_orders(orders: DataFrame) -> DataFrame:
    """Each shopper's future orders: those whose eval_set is exactly 'train' or 'test'."""
    return orders.where(F.col("eval_set").isin(FUTURE_SETS)).select("user_id", "eval_set", "order_id")


def users_with_future_order(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Every user of the history with each future order, or one row of NULLs if none."""
    users = history.select("user_id").distinct()
    return users.join(future_orders(orders), "user_id", "left").select("user_id", "eval_set", "order_id")


def candidates(history: DataFrame, orders: DataFrame,
               materialize: Materialize = checkpointed, hot_products: int = 64,
               user_reorder_rate: bool = False, line_count: int = 0) -> DataFrame:
    """Every (user, product) of the history with the ten features, once per future order
    of the user (NULL order when the user has none). ``user_reorder_rate`` turns
    ``u_reordered_ratio`` from the user's highest reordered flag into the share of the
    user's reordered lines. ``line_count``, about the number of history lines if known, bounds those
    of a task."""
    pairs = materialize(pairs_with_user(history, orders, user_reorder_rate, line_count), "pair_stats")
    products = materialize(products_from_pairs(pairs.where("once")), "product_rollup")
    # A product in most baskets is in most users' pairs: its rows meet a broadcast of the
    # few hottest products map-side, the rest go through the shuffle join.
    joined = join_splitting_hot_keys(pairs.where("user_id IS NOT NULL"), products, ["product_id"], "p_total_purchases",
                                     hot_products).withColumn("total_orders", F.col("u_total_orders"))
    return joined.select(
        *KEY, *_pair_columns(joined),
        "u_total_orders", "u_reordered_ratio", "p_total_purchases", "p_reorder_ratio",
        "eval_set", "order_id",
    )


def reordered_labels(train_lines: DataFrame) -> DataFrame:
    """(order_id, product_id) of latest-basket lines flagged as reordered, once each, so
    repeated lines can never multiply candidate rows."""
    return (
        train_lines.where(F.col("reordered") == 1)
        .select("order_id", "product_id").distinct()
        .withColumn("_hit", F.lit(1))
    )


def training_set(cands: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Candidates of 'train' baskets with label ``reordered``: 1 when the basket holds the
    product flagged as reordered, else 0. Products first bought in that basket are not
    candidates; every row keeps its own product_id."""
    # what follows from other columns is left out of the join and worked out again behind it
    labelled = cands.where(F.col("eval_set") == "train").select(
        *KEY, "order_id", F.col("uxp_total_bought").alias("n_lines"), "total_orders", "first_order_number",
        "u_reordered_ratio", "p_total_purchases", "p_reorder_ratio",
    ).join(dealt_for(reordered_labels(train_lines), ["order_id", "product_id"], CANDIDATES_PER_LINE * train_lines.count()),
           ["order_id", "product_id"], "left")
    return labelled.select(*KEY, *_pair_columns(labelled), F.col("total_orders").alias("u_total_orders"),
                           "u_reordered_ratio", "p_total_purchases", "p_reorder_ratio",
                           F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("reordered"))


def scoring_set(cands: DataFrame) -> DataFrame:
    """Unlabelled candidates of withheld ('test') baskets."""
    return cands.where(F.col("eval_set") == "test").select(*KEY, *FEATURES)


def label_candidates_with_lines(cands: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Candidates of 'train' baskets left-joined to that basket's lines on (order_id,
    product_id): one row per matching line, NULL reordered when none matches."""
    left = cands.where(F.col("eval_set") == "train").select("user_id", "product_id", "order_id")
    right = dealt_for(train_lines.select("order_id", "product_id", "reordered"), ["order_id", "product_id"],
                      CANDIDATES_PER_LINE * train_lines.count())
    return left.join(right, ["order_id", "product_id"], "left").select(
        "user_id", "product_id", "order_id", "reordered")


def demand(predictions: DataFrame, inventory: DataFrame, products: DataFrame, aisles: DataFrame,
           departments: DataFrame) -> DataFrame:
    """Per product with a prediction: candidates, predicted and expected buyers, names and the
    usual sales figure; names and figure are NULL where a lookup finds nothing."""
    buyers = predictions.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("predicted_reordered") == 1).alias("predicted_buyers"),
        F.sum("reorder_probability").alias("expected_buyers"))
    # the usual figure is the same on all weekdays of a product
    usual = inventory.groupBy("product_id").agg(F.first("avg_sales").alias("avg_sales"))
    return (buyers.join(products, "product_id", "left")
            .join(aisles, "aisle_id", "left").join(departments, "department_id", "left")
            .join(usual, "product_id", "left")
            .select("product_id", "product_name", "aisle", "department", "candidates", "predicted_buyers",
                    "expected_buyers", "avg_sales"))
