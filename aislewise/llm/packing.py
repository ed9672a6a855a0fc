"""Documents packed into training sequences by best fit, with conflicts.

A bin is one training sequence of ``capacity`` tokens. Open bins are kept in the order of the
room they have left. A document goes to the fullest bin that still has room and no conflict: the
search starts at the first bin with enough room and goes on to the next until one is
compatible. Each bin carries bitmaps of its sources and duplicate clusters. A cluster may
occur once per bin, a source ``per_source`` times.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(sizes: Sequence[int], sources: Sequence[Hashable], clusters: Sequence[Hashable], capacity: int,
         per_source: int) -> list[tuple[int, int]]:
    """Bin number and start within the bin of each piece, largest pieces placed first.

    No size may exceed ``capacity``. None as a source or cluster conflicts with nothing.
    """
    often = [Counter(sources), Counter(clusters)]
    # only values that can conflict need a bit
    source_bit = {v: 1 << i
                  for i, v in enumerate(v for v, n in often[0].items() if v is not None and n > per_source)}
    cluster_bit = {v: 1 << i for i, v in enumerate(v for v, n in often[1].items() if v is not None and n > 1)}
    planes: list[list[int]] = []  # per bin, one source bitmap for each of the documents allowed
    held: list[int] = []  # per bin, the bitmap of clusters
    room: list[tuple[int, int]] = []  # (tokens left, bin), in order
    placed = [(0, 0)] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        source, cluster = source_bit.get(sources[k], 0), cluster_bit.get(clusters[k], 0)
        at = bisect_left(room, (sizes[k], -1))
        while at < len(room) and (held[room[at][1]] & cluster or planes[room[at][1]][-1] & source):
            at += 1
        if at < len(room):
            left, bin_ = room.pop(at)
        else:
            left, bin_ = capacity, len(held)
            held.append(0)
            planes.append([0] * per_source)
        placed[k] = (bin_, capacity - left)
        held[bin_] |= cluster
        if source:
            free = next(i for i, plane in enumerate(planes[bin_]) if not plane & source)
            planes[bin_][free] |= source
        insort(room, (left - sizes[k], bin_))
    return placed


def token_estimate(text: Column | str) -> Column:
    """Tokens of a text at four UTF-8 bytes each, rounded up; 0 for NULL."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def pack_documents(docs: DataFrame, tokens: Column, cluster: Column, id_col: str = "doc_id",
                   source_col: str = "source", capacity: int = 4096, per_source: int = 4,
                   batch: int = 20_000) -> DataFrame:
    """One row per piece of a document: its id, ``piece`` (from 0), ``first_token`` (the piece's
    place in the document), ``tokens``, ``bin_id`` and ``bin_start`` (its place in the bin).

    A document longer than ``capacity`` is cut into pieces that fill bins, and its rest is
    packed like a document. Documents are dealt evenly over tasks, and each task packs
    ``batch`` of them at a time, so neither a frequent source nor a large cluster gathers
    anywhere. Every document returns, those without tokens (NULL length counts as 0), without
    an id and repeated rows included. NULL sources and clusters conflict with nothing.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("capacity and per_source must be positive")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, waiting = TaskContext.get().partitionId(), 0, None
        for rows in batches:
            waiting = rows if waiting is None else pd.concat([waiting, rows])
            while len(waiting) >= batch:
                yield place(waiting.iloc[:batch], f"{task}-{number}")
                number, waiting = number + 1, waiting.iloc[batch:]
        if waiting is not None and len(waiting):
            yield place(waiting, f"{task}-{number}")

    def place(rows: pd.DataFrame, name: str) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        pieces = rows.loc[rows.index.repeat((rows["tokens"] - 1).clip(lower=0) // capacity + 1)]
        pieces = pieces.assign(piece=pieces.groupby(level=0).cumcount()).reset_index(drop=True)
        pieces["first_token"] = pieces["piece"] * capacity
        pieces["tokens"] = (pieces["tokens"] - pieces["first_token"]).clip(upper=capacity)
        known = pieces[["source", "cluster"]].astype(object).where(pieces[["source", "cluster"]].notna(), None)
        placed = pack(pieces["tokens"].tolist(), known["source"].tolist(), known["cluster"].tolist(), capacity,
                      per_source)
        pieces["bin_id"] = [f"{name}-{b}" for b, _ in placed]
        pieces["bin_start"] = [s for _, s in placed]
        return pieces[["id", "piece", "first_token", "tokens", "bin_id", "bin_start"]]

    rows = docs.select(F.col(id_col).cast("string").alias("id"),
                       F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long").alias("tokens"),
                       F.col(source_col).cast("string").alias("source"),
                       cluster.cast("string").alias("cluster"))
    out = rows.hint("rebalance").mapInPandas(
        packed, "id string, piece int, first_token long, tokens long, bin_id string, bin_start int")
    return out.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
