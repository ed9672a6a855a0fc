"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenure bands, right-closed: (upper bound in months, label). Above the last bound is
# 'Tenure_gt_60'.
TENURE_BANDS = [
    (12, "Tenure_0-12"),
    (24, "Tenure_12-24"),
    (48, "Tenure_24-48"),
    (60, "Tenure_48-60"),
]
TENURE_TOP_BAND = "Tenure_gt_60"

# A decimal number with optional sign, fraction and exponent; anything else is not a charge.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def tenure_bucket(tenure: Column | str) -> Column:
    """Right-closed tenure band; NULL tenure gives NULL, 0 and negatives fall in the first band."""
    t = F.col(tenure) if isinstance(tenure, str) else tenure
    expr = None
    for upper, label in TENURE_BANDS:
        expr = F.when(t <= upper, label) if expr is None else expr.when(t <= upper, label)
    return expr.when(t > TENURE_BANDS[-1][0], TENURE_TOP_BAND)


def text_to_float(text: Column | str) -> Column:
    """Charge text to a 32-bit float: decimal numbers (spaces around allowed) keep their
    value; blanks, 'n/a', 'NaN' and any other text become NULL without failing the job."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("float"))


def replace_exact(column: str, old: str, new: str) -> Column:
    """``new`` where the column equals ``old`` exactly, else the value itself (NULL stays NULL)."""
    c = F.col(column)
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def order_span(total_orders: Column, first_order_number: Column) -> Column:
    """Orders since the first purchase, inclusive."""
    return total_orders - first_order_number + F.lit(1)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ratio; NULL instead of an error when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_gap(average: Column, value: Column) -> Column:
    """``average - value`` rounded to a whole number, halves away from zero, as a double."""
    return F.round(average - value, 0).cast("double")


HASH_SPACE = 2 ** 53


def hash_rank(seed: int, *columns: Column | str) -> Column:
    """A 53-bit integer from a 64-bit hash of ``seed`` and ``columns`` (uniform over rows)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *cols), 11)


def unit_hash(seed: int, *columns: Column | str) -> Column:
    """A value in [0, 1) drawn from a 64-bit hash of ``seed`` and ``columns``.

    It depends only on the row's values, never on partitioning or row order, so splits
    and samples built on it repeat exactly on every run.
    """
    return hash_rank(seed, *columns).cast("double") / F.lit(float(HASH_SPACE))
