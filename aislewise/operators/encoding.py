"""Category indexes, one-hot arrays and feature arrays.

The index tables are computed with one distributed aggregate and reproduce the order
``StringIndexer`` uses (descending frequency, ties by value as text), so they document
exactly what the fitted encoders do.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_index_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column_name, value) with its frequency and category_index: 0.0 for the
    most frequent value, ties ordered by the value as text (case-sensitive)."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], columns, "column_name", "value").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return freq.select("column_name", "value", "frequency",
                       (F.row_number().over(order) - 1).cast("double").alias("category_index"))


def label_index_table(df: DataFrame, label: str, index_col: str = "label") -> DataFrame:
    """One row per label value with its frequency and index (0.0 the most frequent)."""
    t = category_index_table(df, [label])
    return t.select(F.col("value").alias(label), "frequency", F.col("category_index").alias(index_col))


def one_hot_array(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Rows of ``keep`` plus ``value`` (the column as text) and ``encoded``: k-1 indicator
    doubles, the least frequent category encoded as all zeros."""
    indexed_col, vec_col = f"{column}__index", f"{column}__vec"
    text = df.withColumn(column, F.col(column).cast("string"))
    indexer = StringIndexer(inputCol=column, outputCol=indexed_col).fit(text)
    encoder = OneHotEncoder(inputCol=indexed_col, outputCol=vec_col, dropLast=True)
    indexed = indexer.transform(text)
    encoded = encoder.fit(indexed).transform(indexed)
    return encoded.select(*keep, F.col(column).alias("value"),
                          vector_to_array(vec_col).alias("encoded"))


def feature_array(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Rows of ``keep`` plus ``features``: the columns as one ordered array of doubles, as
    the model's assembler builds it; NULL when any feature is NULL, instead of failing."""
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    assembled = assembler.transform(df)
    return assembled.select(*keep, F.when(complete, vector_to_array("_features")).alias("features"))
