"""Near-duplicate vectors by an inverted multi-index.

Vectors are scaled to length one and cut in halves. Each half has a codebook of its own, and a
cell of the index is a pair of codewords, so small codebooks make a fine grid. From a vector,
cells are visited in the order of the summed distances of the halves to their codewords. How
many are visited is measured: for vectors of the sample and partners just at the similarity
threshold, so many that the partner's cell is reached at the target recall. Vectors in visited
cells are then compared exactly, in double precision.

Equal vectors are compared once and weighted by their number. Comparison runs block by block:
crowded cells are split in blocks of bounded size, and a block returns link counts and a
spanning set of links instead of all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.graph import connected_components, join_by_node
from aislewise.sources.stage import checkpointed


def _unit(vectors: pd.Series | list, width: int) -> np.ndarray:
    """Rows of length one in double precision, padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    out /= np.abs(out).max(1, keepdims=True)  # so that squares stay finite
    return out / np.sqrt((out * out).sum(1, keepdims=True))


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ words.T + (words * words).sum(1)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means centres of the rows of ``x``."""
    words = x[rng.choice(len(x), size, replace=len(x) < size)]
    for _ in range(rounds):
        nearest = _distances(x, words).argmin(1)
        total = np.zeros_like(words)
        np.add.at(total, nearest, x)
        count = np.bincount(nearest, minlength=size)[:, None]
        words = np.where(count > 0, total / np.maximum(count, 1), words)
    return words


@dataclass
class MultiIndex:
    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def cells(self, x: np.ndarray, visits: int) -> np.ndarray:
        """For each row, its ``visits`` nearest cells, nearest first."""
        half = x.shape[1] // 2
        a, b = _distances(x[:, :half], self.left), _distances(x[:, half:], self.right)
        # the n nearest cells only use the n nearest codewords of each half
        n = min(visits, a.shape[1])
        near_a, near_b = a.argsort(1, kind="stable")[:, :n], b.argsort(1, kind="stable")[:, :n]
        total = np.take_along_axis(a, near_a, 1)[:, :, None] + np.take_along_axis(b, near_b, 1)[:, None]
        order = total.reshape(len(x), -1).argsort(1, kind="stable")[:, :visits]
        row = np.arange(len(x))[:, None]
        return near_a[row, order // n] * b.shape[1] + near_b[row, order % n]

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, threshold: float, recall: float, seed: int = 7) -> MultiIndex:
        """Codebooks of ``size`` words, and the number of visits that reaches ``recall``."""
        rng, half = np.random.default_rng(seed), sample.shape[1] // 2
        index = cls(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng))
        x = sample[:2000]
        away = rng.normal(size=x.shape) * (np.abs(x).max(0) > 0)
        away -= (away * x).sum(1, keepdims=True) * x
        away /= np.maximum(np.sqrt((away * away).sum(1, keepdims=True)), 1e-12)
        partner = index.cells(threshold * x + np.sqrt(max(0.0, 1 - threshold ** 2)) * away, 1)
        rank = np.concatenate([(index.cells(x[i:i + 100], size * size) == partner[i:i + 100]).argmax(1)
                               for i in range(0, len(x), 100)])
        index.visits = int(np.quantile(rank, recall, method="higher")) + 1
        return index


def _compare(rows: pd.DataFrame, threshold: float, width: int) -> pd.DataFrame:
    """Links between the visitors and the members of one block, each pair once."""
    seeking, held = rows[rows["seeks"]], rows[~rows["seeks"]]
    none = pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    if seeking.empty or held.empty:
        return none
    a, b = seeking["id"].to_numpy(), held["id"].to_numpy()
    linked = (_unit(seeking["vector"], width) @ _unit(held["vector"], width).T >= threshold) & (a[:, None] < b)
    i, j = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    if not len(i):
        return none
    linked, a, b = linked[np.ix_(i, j)], a[i], b[j]
    root_a, far = a.copy(), np.iinfo(np.int64).max
    while True:  # the smallest id in reach within the block
        root_b = np.where(linked, root_a[:, None], far).min(0)
        lower = np.minimum(root_a, np.where(linked, root_b, far).min(1))
        if (lower == root_a).all():
            break
        root_a = lower
    return pd.DataFrame({"id": np.concatenate([a, b]), "root": np.concatenate([root_a, root_b]),
                         "links": np.concatenate([linked @ held["copies"].to_numpy()[j],
                                                  seeking["copies"].to_numpy()[i] @ linked])})


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label",
                           threshold: float = 0.93, recall: float = 0.99, sample: int = 20_000,
                           per_cell: int = 2000,
                           block: int = 1024) -> DataFrame:
    """One row per row of ``rows``: its id, ``n_links`` (other vectors with the same label and a
    cosine of at least ``threshold``), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own id).

    Codebooks are fitted on about ``sample`` vectors; every vector is indexed and searched.
    Their size grows with the square root of the number of vectors, for ``per_cell`` vectors a
    cell. Vectors that are NULL, empty, all zeros or hold a NULL, NaN or infinity, and vectors
    without a label, link with nothing; vectors of different lengths do not link. Repeated rows
    link with each other. Rows without an id count as links of others.
    """
    all_rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0), F.lit(False))
    # equal vectors, with the smallest id and a key of their own
    distinct = checkpointed(all_rows.where(sound).groupBy("label", "vector")
                            .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                            .withColumn("id", F.monotonically_increasing_id()))
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return all_rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                               F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    width += width % 2
    share = min(1.0, sample / count)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    drawn = distinct.where(draw <= share * (1 << 30)).select("vector").toPandas()["vector"]
    size = max(4, round((count / per_cell) ** 0.5))
    index = MultiIndex.fit(_unit(drawn, width), size, threshold, recall)

    @F.pandas_udf("array<int>")
    def visited(vectors: pd.Series) -> pd.Series:
        return pd.Series([c for i in range(0, len(vectors), 500)
                          for c in index.cells(_unit(vectors.iloc[i:i + 500], width), index.visits)])

    placed = checkpointed(distinct.withColumns({"cells": visited("vector"), "length": F.size("vector")}))
    place = ["label", "length", "cell"]
    held = placed.withColumn("cell", F.col("cells")[0])
    seeks = placed.withColumn("cell", F.explode("cells"))
    blocks = held.groupBy(*place).agg(F.ceil(F.count("*") / block).alias("held_blocks")).join(
        seeks.groupBy(*place).agg(F.ceil(F.count("*") / block).alias("seek_blocks")), place)

    def dealt(side: DataFrame, own: str, other: str, seeking: bool) -> DataFrame:
        """Each row in one block of its own side, met with every block of the other."""
        mine = F.pmod(F.xxhash64("id"), F.col(own))
        theirs = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return side.join(blocks, place).select(*place, mine.alias(own), theirs.alias(other), "id", "vector",
                                               "copies", F.lit(seeking).alias("seeks"))

    pairs = dealt(seeks, "seek_blocks", "held_blocks", True).unionByName(
        dealt(held, "held_blocks", "seek_blocks", False))
    links = checkpointed(pairs.groupBy(*place, "seek_blocks", "held_blocks").applyInPandas(
        lambda block_rows: _compare(block_rows, threshold, width), "id long, links long, root long"))
    roots = connected_components(links, "id", "root")
    placed = checkpointed(distinct.select("id", "first").join(roots.select(F.col("node").alias("id"), "component"), "id", "left")
                          .withColumn("component", F.coalesce("component", "id")))
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = join_by_node(placed, lowest, "component").select("id", "component_id")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.join(counted, "id", "left").join(named, "id").select(
        "label", "vector", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = all_rows.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
