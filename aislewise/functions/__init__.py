"""Column expressions built from Spark's built-in functions."""

from aislewise.functions.columns import (
    order_span,
    replace_exact,
    rounded_gap,
    safe_ratio,
    tenure_bucket,
    text_to_float,
    unit_hash,
)

__all__ = [
    "order_span", "replace_exact", "rounded_gap", "safe_ratio",
    "tenure_bucket", "text_to_float", "unit_hash",
]
