"""Rows to learn from: which are held out, and bounded samples of the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """True for the rows kept for testing, chosen by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value (all of them where there are fewer).

    A row is taken when the hash of its key falls under its label's share, so the choice
    repeats exactly and nothing is sorted or shuffled. Rows with a NULL label are left out.
    """
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count()
              .collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, min(1.0, per_label / count)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(F.col(label).isNotNull() & (draw < share))
