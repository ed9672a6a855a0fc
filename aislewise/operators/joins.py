"""Equi-joins that stay balanced when a few keys hold a large share of the rows.

In a shuffle join every row of one key goes to one task, so a product that appears in most
baskets turns one task into the whole job. Both joins here work from a bounded set of hot
keys (``hottest`` picks the ``n`` heaviest), so broadcasting them is safe at any input size:

* ``join_splitting_hot_keys`` joins the large side's hot rows map-side against a broadcast
  of just those keys and sends only the rest through the shuffle join; it reads the large
  side twice, which suits a stored table;
* ``join_salting_hot_keys`` reads the large side once: rows of hot keys get a salt and the
  matching rows of the small side are repeated per salt, so one shuffle join spreads each
  hot key over many tasks; it suits a large side that is itself the result of a join, with
  the hot keys found from a cheap scan beforehand.

A session's number of shuffle partitions is the same for any input, so tasks would grow with the
tables until they sort on disk. ``dealt_for`` bounds the rows of a task instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 2_000_000


def dealt_for(side: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``side`` dealt by ``keys`` over so many tasks that each gets about ``ROWS_PER_TASK`` of
    ``rows`` rows. Given the smaller side of a join on ``keys`` and the rows of the larger one, Spark
    deals the larger one alike. Unchanged where the session's number of tasks will do."""
    tasks = -(-rows // ROWS_PER_TASK)
    enough = tasks <= int(side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return side if enough else side.repartition(tasks, *keys)


def hottest(small: DataFrame, keys: list[str], weight: str, hot_keys: int) -> DataFrame:
    """The ``hot_keys`` rows of ``small`` with the largest ``weight`` (ties by key)."""
    return small.orderBy(F.col(weight).desc_nulls_last(), *[F.col(k).asc() for k in keys]).limit(hot_keys)


def join_splitting_hot_keys(large: DataFrame, small: DataFrame, keys: list[str], weight: str,
                            hot_keys: int = 64) -> DataFrame:
    """Inner join of ``large`` and ``small`` on ``keys`` (unique in ``small``).

    ``weight`` is a column of ``small`` that grows with the number of ``large`` rows per key,
    such as a purchase count. The result equals ``large.join(small, keys)``.
    """
    dealt = dealt_for(small, keys, large.count())
    if hot_keys <= 0:
        return large.join(dealt, keys, "inner")
    hot = hottest(small, keys, weight, hot_keys)
    hot_rows = large.join(F.broadcast(hot), keys, "inner")
    cold_rows = (large.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
                 .join(dealt, keys, "inner"))
    return hot_rows.unionByName(cold_rows)


def join_salting_hot_keys(large: DataFrame, small: DataFrame, keys: list[str], hot: DataFrame,
                          salts: int = 32, how: str = "inner", rows: int = 0) -> DataFrame:
    """Inner or left join of ``large`` and ``small`` on ``keys`` (unique in ``small``) in
    one pass over ``large``. ``rows``, about the number of its rows if known, bounds those of a task.

    ``hot`` holds a bounded number of rows over some of the ``keys`` columns (for example
    the heaviest products from ``hottest``); it is broadcast. Rows of ``large`` matching a
    hot row get a salt from a hash of their own values (so a retried task assigns the same
    salt), and the matching rows of ``small`` are repeated once per salt. The join on keys
    and salt then spreads each hot key over ``salts`` tasks, while every other key keeps
    salt 0 on both sides, so a left join keeps its meaning. The extra rows on the small side
    are at most ``salts - 1`` per small row matching a hot row. Identical rows share a salt;
    a key made of many identical rows is left to adaptive execution's skew split, which
    divides a partition by map output rather than by key.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if salts <= 1:
        return large.join(dealt_for(small, keys, rows), keys, how)
    hot_cols = [c for c in hot.columns if c in keys]
    flags = F.broadcast(hot.select(*hot_cols).distinct().withColumn("_hot", F.lit(True)))
    own_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    salted_large = large.join(flags, hot_cols, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(own_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    salted_small = small.join(flags, hot_cols, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                           .otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    salted_keys = [*keys, "_salt"]
    return salted_large.join(dealt_for(salted_small, salted_keys, rows), salted_keys, how).drop("_salt")
