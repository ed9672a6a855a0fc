"""Table profiles and counts, computed as single distributed aggregates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType, T.BooleanType)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its stored row count (repeats, NULL rows and orphans count)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value, smallest class first (ties by label value)."""
    return df.groupBy(label).count().orderBy(F.col("count").asc(), F.col(label).asc())


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: non-null and null counts, mean, sample standard deviation, min and max.

    Statistics are taken as doubles, so numbers compare as numbers; text columns get
    counts only. One aggregate pass covers every column, then the result is unpivoted.
    """
    stats = []
    rows = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        numeric = isinstance(field.dataType, _NUMERIC)
        x = c.cast("double") if numeric else None
        stats += [
            F.count(c).alias(f"n{i}"),
            F.count_if(c.isNull()).alias(f"z{i}"),
            (F.avg(x) if numeric else F.lit(None).cast("double")).alias(f"a{i}"),
            (F.stddev_samp(x) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            (F.min(x) if numeric else F.lit(None).cast("double")).alias(f"lo{i}"),
            (F.max(x) if numeric else F.lit(None).cast("double")).alias(f"hi{i}"),
        ]
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("n_values"),
            F.col(f"z{i}").cast("long").alias("n_nulls"),
            F.col(f"a{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        ))
    return df.agg(*stats).select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def median(df: DataFrame, column: str) -> float | None:
    """Exact median of a numeric column, the mean of the middle two of an even count; None without
    values. NULL and NaN are left out.

    Two estimated quantiles enclose the middle, so that only about one value in two thousand is
    put in order, each different value once.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL AND NOT isnan(v)")
    n, bounds = values.agg(F.count("v"), F.percentile_approx("v", [0.4998, 0.5002], 10_000)).first()
    if not n:
        return None
    low, high = bounds
    below = values.where(F.col("v") < low).count()
    reach = F.sum("count").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)) + below
    middle = (values.where(F.col("v").between(low, high)).groupBy("v").count().select("v", reach.alias("reach"))
              .agg(*[F.min(F.when(F.col("reach") >= rank, F.col("v"))) for rank in ((n + 1) // 2, n // 2 + 1)])
              .first())
    return sum(middle) / 2
