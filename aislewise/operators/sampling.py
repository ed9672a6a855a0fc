"""Repeatable splits and row caps.

All are driven by a hash of each row's values and a seed, never by partition layout or row
order, so they give the same rows on every run, partitioning and cluster size;
``DataFrame.randomSplit`` does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions import unit_hash
from aislewise.functions.columns import HASH_SPACE, hash_rank


def split_column(columns: list[str], weights: dict[str, float], seed: int):
    """A column naming each row's part, drawn from ``weights`` by a hash of ``columns``."""
    total = float(sum(weights.values()))
    if total <= 0:
        raise ValueError("weights must sum to a positive number")
    u = unit_hash(seed, *columns)
    items = list(weights.items())
    expr = None
    bound = 0.0
    for name, w in items[:-1]:
        bound += w / total
        expr = F.when(u < bound, name) if expr is None else expr.when(u < bound, name)
    last = items[-1][0]
    return F.lit(last) if expr is None else expr.otherwise(last)


TRAIN_TEST = {"train": 0.7, "test": 0.3}


def split_by_key(df: DataFrame, columns: list[str], weights: dict[str, float] | None = None,
                 seed: int = 200, split_col: str = "split") -> DataFrame:
    """Label every row with its part (``train``/``test`` by default, 70/30), a function of its
    values in ``columns``: rows equal in these share a part."""
    return df.withColumn(split_col, split_column(columns, weights or TRAIN_TEST, seed))


def numbered_copies(df: DataFrame, number: str, chunk: int = 10000) -> DataFrame:
    """Every row of ``df`` with ``number`` counting the copies of equal rows from 0.

    Equal rows are counted map-side and written out again in chunks. Chunks after a row's
    first are dealt over the tasks, so a row with very many copies never fills one task.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = rows.withColumn("_chunk", F.explode(F.expr(f"sequence(0L, (_copies - 1) DIV {chunk}L)")))

    def copies(part: DataFrame) -> DataFrame:
        last = f"least(_copies, (_chunk + 1) * {chunk}L) - 1"
        return part.withColumn(number, F.explode(F.expr(f"sequence(_chunk * {chunk}L, {last})"))).drop("_copies", "_chunk")

    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = chunks.where("_chunk > 0").repartition(tasks, F.xxhash64(*df.columns, "_chunk"))
    return copies(chunks.where("_chunk = 0")).unionByName(copies(rest))


def train_test_split(df: DataFrame, weights: dict[str, float] | None = None, seed: int = 200,
                     split_col: str = "split") -> DataFrame:
    """Every row with its part (``train``/``test`` by default, 70/30).

    The part is drawn by a hash of the row's values and its number among equal rows, so
    repeated rows spread over the parts by weight and the result is the same on every rerun
    and partitioning.
    """
    numbered = numbered_copies(df, "_copy")
    return split_by_key(numbered, [*df.columns, "_copy"], weights, seed, split_col).drop("_copy")


def cap_rows(df: DataFrame, n: int, seed: int = 7, key: list[str] | None = None,
             buckets: int = 4096, final_rows: int = 50000) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest seeded hash of ``key`` (all
    columns by default), so the same inputs and seed give the same rows.

    No step sorts the table or gathers ``n`` rows in one task. A histogram of the hash over
    ``buckets`` ranges (a few thousand counts reach the driver) finds the range holding the
    n-th row; the range is narrowed the same way until it holds at most ``final_rows`` rows, and
    then to the hash of the n-th row itself. A plain filter keeps the rows up to that hash, in one
    pass; only rows that share it are ordered, if not all of them fit.
    ``key`` should identify rows; rows equal in ``key`` share a hash.
    """
    if n <= 0:
        return df.limit(0)
    key = key or df.columns
    ranked = df.withColumn("_h", hash_rank(seed, *key))
    h = F.col("_h")

    def histogram(lo: int, hi: int, step: int) -> list[tuple[int, int]]:
        in_range = ranked.where((h >= lo) & (h < hi))
        return sorted((r["b"], r["count"]) for r in
                      in_range.groupBy(F.expr(f"(_h - {lo}L) div {step}L").alias("b")).count().collect())

    lo, hi, need, step = 0, HASH_SPACE, n, -(-HASH_SPACE // buckets)
    counts = histogram(lo, hi, step)
    if sum(count for _, count in counts) <= n:
        return df
    while True:
        for b, count in counts:
            if count >= need:
                break
            need -= count
        lo, hi = lo + b * step, min(hi, lo + (b + 1) * step)
        if count == need or hi - lo <= 1:
            break
        step = 1 if count <= final_rows else -(-(hi - lo) // buckets)
        counts = histogram(lo, hi, step)
    if count == need:
        return ranked.where(h < hi).drop("_h")
    edge = ranked.where((h >= lo) & (h < hi)).orderBy("_h", *key).limit(need)
    return ranked.where(h < lo).unionByName(edge).drop("_h")


def first_row(df: DataFrame) -> DataFrame:
    """A single row, keeping the table's schema even when the row holds NULLs."""
    return df.limit(1)
