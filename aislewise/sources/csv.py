"""Comma-separated sources: header files read with inferred or all-text columns, and
named catalog tables registered over folders of such files.

Quoted fields follow RFC 4180: a field holding the delimiter, a quote or a line break is
quoted, with inner quotes doubled. Reading with ``multi_line`` honours line breaks inside
quotes, but Spark then reads each file in one task. It is therefore off unless asked for, and
used for tables with free text only (``FREE_TEXT_TABLES``); large files of all others are split.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_QUOTING = {"quote": '"', "escape": '"'}

#: Raw tables whose names are free text and can hold line breaks.
FREE_TEXT_TABLES = frozenset({"products", "aisles", "departments"})


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read header CSV files, inferring column types from the values (one extra pass)."""
    return (spark.read.options(header=True, inferSchema=True, multiLine=multi_line, **_QUOTING)
            .csv(path))


# Stands for a quoted empty field while reading; Spark would otherwise make it NULL too.
_EMPTY = "\0empty\0"


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = False,
                     keep_empty: bool = False) -> DataFrame:
    """Read header CSV files with every column as text. Empty fields are NULL; with
    ``keep_empty``, quoted empty fields are empty text instead."""
    reader = spark.read.options(header=True, multiLine=multi_line, **_QUOTING)
    if not keep_empty:
        return reader.csv(path)
    rows = reader.option("emptyValue", _EMPTY).csv(path)
    return rows.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in rows.columns])


# Declared text columns of the raw retail files, with their comments.
RETAIL_CSV_COLUMNS = {
    "aisles": [
        ("aisle_id", "aisle key"),
        ("aisle", "aisle name"),
    ],
    "departments": [
        ("department_id", "department key"),
        ("department", "department name"),
    ],
    "products": [
        ("product_id", "product key"),
        ("product_name", "product name as exported"),
        ("aisle_id", "aisle of the product"),
        ("department_id", "department of the product"),
    ],
    "orders": [
        ("order_id", "order key"),
        ("user_id", "shopper"),
        ("eval_set", "prior, train or test"),
        ("order_number", "position of the order in the shopper's sequence"),
        ("order_dow", "weekday of the order"),
        ("order_hour_of_day", "hour of the order"),
        ("days_since_prior_order", "days since the shopper's previous order"),
    ],
    "order_products": [
        ("order_id", "order of the line"),
        ("product_id", "product of the line"),
        ("add_to_cart_order", "position of the product in the basket"),
        ("reordered", "1 if bought in an earlier order"),
    ],
}


_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _quote_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def register_csv_table(spark: SparkSession, name: str, path: str,
                       columns: list[tuple[str, str]], multi_line: bool = False) -> str:
    """(Re-)register ``name`` as an external CSV table over the folder ``path`` with the
    declared text ``columns``. An earlier external registration is dropped first, which never
    touches its files; a table that owns its data is left alone and raises an error."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a table name: {name!r}")
    for column, _ in columns:
        if not _IDENTIFIER.match(column) or "." in column:
            raise ValueError(f"not a column name: {column!r}")
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a table with data of its own; drop or rename it first")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{c}` STRING COMMENT '{_quote_text(comment)}'" for c, comment in columns)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING CSV "
        f"OPTIONS (path '{_quote_text(path)}', header 'true', delimiter ',', "
        f"quote '\"', escape '\"', multiLine '{str(multi_line).lower()}')")
    return name


def register_retail_tables(spark: SparkSession, folders: dict[str, str], prefix: str,
                           columns: dict[str, list[tuple[str, str]]] | None = None) -> dict[str, str]:
    """Register each retail file folder under ``prefix`` + its name; returns name -> table."""
    columns = columns or RETAIL_CSV_COLUMNS
    return {name: register_csv_table(spark, f"{prefix}{name}", path, columns[name], name in FREE_TEXT_TABLES)
            for name, path in folders.items()}


def table_row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per registered table: its unprefixed name and the data rows it reads."""
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows") for name, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)
