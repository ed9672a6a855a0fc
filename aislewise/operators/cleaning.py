"""Row and column cleaning operators."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.functions import replace_exact


def cast_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast each column to its declared type; text that does not parse becomes NULL
    instead of failing the job (``try_cast`` works the same with ANSI mode on or off)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop every row holding a NULL in any column, or a NaN in a floating-point column."""
    return df.dropna(how="any")


def collapse_category(df: DataFrame, columns: list[str], old: str, new: str) -> DataFrame:
    """Replace the exact value ``old`` with ``new`` in ``columns``; other values and NULLs stay."""
    return df.withColumns({c: replace_exact(c, old, new) for c in columns})


def fill_nulls(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs column by column, e.g. ``{"reordered": 0}``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def dedupe_column_names(df: DataFrame, keep: str = "first") -> DataFrame:
    """Drop one copy, by position, of each column name that occurs exactly twice.

    ``keep="first"`` keeps the first copy, ``keep="last"`` the last; every other column
    stays in order. Names occurring more than twice are left alone.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    names = df.columns
    counts = Counter(names)
    drop: set[int] = set()
    for name, n in counts.items():
        if n == 2:
            positions = [i for i, c in enumerate(names) if c == name]
            drop.add(positions[1] if keep == "first" else positions[0])
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select(
        *[F.col(f"_c{i}").alias(name) for i, name in enumerate(names) if i not in drop])
