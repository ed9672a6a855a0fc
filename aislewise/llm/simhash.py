"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints are 64 bits wide and linked at ``max_distance`` differing bits or fewer. They
are cut into so few segments that one segment of any linked pair differs by at most one bit.
Such segments are either equal, or equal once the set bit in which they differ is deleted, so
an equality join of segments with the segments' one-deletion variants finds every linked
pair; the bit distance of the whole fingerprints is then checked.

Only distinct fingerprints take part: copies share one, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.graph import connected_components, join_by_node
from aislewise.sources.stage import checkpointed

BITS = 64
HASH_SEED = 42
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _words(text: bytes, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists from about ``block`` bytes each."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + block)
        end = cut.end() if cut else len(text)
        yield text[start:end].split()
        start = end


def simhash_text(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``; 0 for a text without words."""
    ones, total, tail = np.zeros(BITS, np.int64), 0, []
    for words in _words((text or "").encode().lower()):
        words = tail + words
        runs = zip(*(words[k:] for k in range(shingle_words)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
        total += len(hashes)
        tail = words[max(0, len(words) - shingle_words + 1):]
    if not total and tail:  # fewer words than a shingle holds
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)).astype(np.int64))
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long (see ``simhash_text``); NULL counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash_text(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _pieces(width: int, skip: int | None = None, into: int | None = None) -> list[tuple[int, int]]:
    """(lowest bit, number of bits) of the pieces, each up to ``width`` bits; ``skip`` leaves
    out the bits of that segment of ``into`` bits."""
    return [(low, min(width, BITS - low)) for low in range(0, BITS, width)
            if skip is None or not skip <= low < skip + into]


def _bits(word: str, low: int, n: int) -> str:
    return word if n == BITS else f"(shiftrightunsigned({word}, {low}) & {(1 << n) - 1}L)"


def _segment_join(prints: DataFrame, width: int, crowd: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints with a segment equal or one deletion apart."""
    segments = ", ".join(f"struct({low} AS low, {_bits('print', low, n)} AS segment)"
                         for low, n in _pieces(width))
    plain = prints.selectExpr("print", f"inline(array({segments}))")
    # deleting one set bit gives the other segment of a pair in which that bit is unset
    deleted = plain.selectExpr(
        "print", "low",
        f"explode(transform(filter(sequence(0, {width - 1}), i -> (shiftrightunsigned(segment, i) & 1L) = 1L),"
        " i -> segment ^ shiftleft(1L, i))) AS segment")
    index = plain.withColumn("deleted", F.lit(False)).unionByName(deleted.withColumn("deleted", F.lit(True)))
    crowded = checkpointed(plain.groupBy("low", "segment").count().where(F.col("count") > crowd).drop("count"))
    if crowded.isEmpty():
        a, b = plain, index
    else:
        a, b = (side.join(crowded, ["low", "segment"], "left_anti") for side in (plain, index))
    near = a.alias("a").join(b.alias("b"), ["low", "segment"]).where("b.deleted OR a.print < b.print")
    pairs = near.selectExpr("a.print AS a", "b.print AS b")
    if a is plain:
        return pairs
    return pairs.unionByName(_crowded_join(*(side.join(crowded, ["low", "segment"]) for side in (plain, index)),
                                           width))


def _crowded_join(plain: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """The same pairs for segments that very many fingerprints share.

    The bits outside the shared segment are cut in pieces half as wide. One of them, too,
    differs by at most one bit, so the join key also gets a piece with one bit masked.
    """
    half = width // 2

    def keyed(side: DataFrame) -> DataFrame:
        masked = "CASE low"
        for low, _ in _pieces(width):
            others = (f"struct({p} AS piece, {_bits('print', p, n)} AS bits)" for p, n in _pieces(half, low, width))
            masked += f" WHEN {low} THEN array({', '.join(others)})"
        masked += " END"
        return (side.selectExpr("*", f"inline({masked})")
                .selectExpr("*", f"posexplode(transform(sequence(0, {half - 1}), i -> bits & ~shiftleft(1L, i))) AS (wild, rest)"))

    near = keyed(plain).alias("a").join(keyed(index).alias("b"), ["low", "segment", "piece", "wild", "rest"])
    return near.where("b.deleted OR a.print < b.print").selectExpr("a.print AS a", "b.print AS b")


def linked_fingerprints(prints: DataFrame, max_distance: int = 3, crowd: int = 2000) -> DataFrame:
    """Every pair (``a``, ``b``) of the distinct longs in column ``print`` that differ in at
    most ``max_distance`` (0 to 7) bits.

    Segments that more than ``crowd`` fingerprints share are joined on further bits, which
    finds the same pairs without comparing all fingerprints of the segment.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7")
    if max_distance < 2:  # one segment: the whole fingerprint
        width, crowd = BITS, 1 << 62
    else:
        width = -(-BITS // (max_distance // 2 + 1))
    pairs = _segment_join(prints, width, crowd)
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).distinct()


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of all documents reachable over linked fingerprints, itself included.

    NULL and blank texts have the fingerprint 0, which links like any other. Repeated rows
    each return a row. Documents without an id keep their row and lend no component its id.
    Other columns of ``docs`` are not read. No documents: no rows.
    """
    marked = checkpointed(docs.select(F.col(id_col).alias("id"),
                                      fingerprint(text_col, shingle_words).alias("print")))
    firsts = marked.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(linked_fingerprints(firsts.select("print"), max_distance), "a", "b")
    rooted = checkpointed(firsts.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("component", "print")).drop("component"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = join_by_node(rooted, lowest, "root").select("print", "component_id")
    return marked.join(components, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
