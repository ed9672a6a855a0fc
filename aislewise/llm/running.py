"""Running totals that gather no group, however large, in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.sources.stage import checkpointed


def running_total(rows: DataFrame, group: list[str], order: list[str], amount: Column, name: str,
                  total: str) -> DataFrame:
    """``rows`` with two more columns: ``name``, the sum of ``amount`` over the earlier rows of
    the same group in ascending ``order``, and ``total``, its sum over the whole group.

    Rows are cut into ranges of ``group`` and ``order``. Each range sums its own rows, and only
    one row per range and group is summed over a whole group. Without ``group`` all rows are one.
    Rows that are equal in ``order`` follow each other in any sequence. ``group`` must not be
    NULL; wrap a column that may be into a struct. With an amount of 1, ``name`` numbers the
    rows of a group from 0.
    """
    ranges = checkpointed(
        rows.withColumn("_amount", amount).withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*group, *order, "_row").withColumn("_range", F.spark_partition_id()))
    part = ["_range", *group]
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(*part).agg(F.sum("_amount").alias("_sum"))
    sums = sums.select(
        *part, F.coalesce(F.sum("_sum").over(earlier.partitionBy(*group).orderBy("_range")), F.lit(0)).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(*group)).alias(total))
    within = F.sum("_amount").over(earlier.partitionBy(*part).orderBy(*order, "_row"))
    return (ranges.withColumn("_within", F.coalesce(within, F.lit(0))).join(sums, part)
            .select(*rows.columns, (F.col("_before") + F.col("_within")).alias(name), total))
