"""Benchmark questions in documents, copied or with other numbers, names and units.

Texts are turned into templates: numbers, names and units become typed placeholders, all other
words stay. Windows of consecutive template words of documents and benchmark items are hashed
and joined. Windows of one item that lie at the same distance from a document's are one
reading of the item; in it each value of the item must always stand for the same value of the
document, else only windows with the item's own values count. An item is found where its
readings cover most of its windows.

The words around a copy can change how its ends are read: a capital after an unfinished line
marks a name, and names in a row are one placeholder. Items are therefore indexed both as the
start of a sentence and as a part of one, and a name at an end of an item may be any part of
the document's placeholder that reaches this end.

Letter case tells names from words, so a copy in other letters has another template, and an item
of a few words has no window of a template. Every item is therefore also indexed by its plain
words in lower case, a short one as a single window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.sources.stage import checkpointed

UNITS = frozenset("""
mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ounce ounces pound pounds ton tons
ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degrees kmh mph watt watts volt volts
""".split())

_LITERAL, _NUMBER, _NAME, _UNIT, _ENDS, _SKIP = 0, 1, 2, 4, 8, 16  # flags in the lowest bits of a coded word
_FLAGS = np.uint64(31)
_EDGES = re.compile(r"^[^\w$€£+-]+|[^\w%$€£]+$")
_ANY = re.compile(r"\w")
_NUMERIC = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*[%$€£]?$")
_PLACEHOLDER = {_NUMBER: np.uint64(101), _NAME: np.uint64(103), _UNIT: np.uint64(107)}
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = np.uint64(0xD6E8FEB86659FD93)  # keeps windows of plain words apart from those of templates
_FILTER_BITS, _FILTER_SHIFTS = 1 << 28, (0, 18, 36)


class _Codes(dict):
    """Words, as split at white space, to a hash of the bare word with flags."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        bare = word.strip(".,;:!?\"'()*#&")
        plain = bare.isalpha()  # most words, which need no closer look
        if not plain:
            bare = _EDGES.sub("", word)
        flags = _ENDS if word[-1] in ".!?:" or word[-2:-1] in (".", "!", "?") else 0
        if not plain and not _ANY.search(bare):
            flags |= _SKIP
        elif not plain and _NUMERIC.match(bare):
            flags |= _NUMBER
        elif bare.lower() in UNITS:
            flags |= _UNIT
        elif bare[0].isupper() and not bare.isupper():
            flags |= _NAME
        code = self[word] = xxhash.xxh64_intdigest(bare.lower().encode("utf-8", "replace")) & ~31 | flags
        return code


def _coded(text: str | None, codes: _Codes) -> np.ndarray:
    words = (text or "").split()
    return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def template_of(coded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the coded words of a text: hashes of the template's words, the value in each placeholder (0 for other words), the
    values before names in a row are joined, and where among these each template word starts.

    A capital marks a name inside a sentence only, a unit follows a number, and names in a
    row are one placeholder.
    """
    ended = np.concatenate([[True], (coded[:-1] & np.uint64(_ENDS)) > 0])[:len(coded)]
    keep = (coded & np.uint64(_SKIP)) == 0
    coded, ended = coded[keep], ended[keep]
    flags, value = (coded & _FLAGS).astype(np.int64), coded & ~_FLAGS
    number = (flags & _NUMBER) > 0
    name = ((flags & _NAME) > 0) & ~ended
    unit = ((flags & _UNIT) > 0) & np.concatenate([[False], number[:-1]])[:len(number)]
    word, slot = value.copy(), np.where(number | name | unit, value | np.uint64(1), np.uint64(0))
    for mask, kind in ((number, _NUMBER), (name, _NAME), (unit, _UNIT)):
        word[mask] = _PLACEHOLDER[kind]
    first = np.flatnonzero(~(name & np.concatenate([[False], name[:-1]])[:len(name)]))
    return word[first], np.add.reduceat(slot, first) if len(first) else slot, slot, first


def _windows(word: np.ndarray, slot: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window, and whether at least two of its words are no placeholders."""
    n = max(0, len(word) - size + 1)
    mixed, literal = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for k in range(size):
        mixed = (mixed ^ word[k:k + n]) * _STEP
        mixed ^= mixed >> np.uint64(29)
        literal += slot[k:k + n] == 0
    return mixed, literal >= min(2, size)


def _plain_windows(coded: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """Hashes of the windows of plain words, for each size."""
    word = coded[(coded & np.uint64(_SKIP)) == 0] & ~_FLAGS
    return {size: _windows(word, word, size)[0] ^ _PLAIN for size in sizes}


def _item_templates(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Each item as the start of a sentence, as a part of one and as plain words: ``item``,
    ``template`` (a hash of the template and of which placeholders hold equal values),
    ``item_slots``, the value of every placeholder, ``windows``, their places and hashes, and
    ``plain``, the size of the windows of plain words (NULL for templates)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            out = []
            for key, text in zip(batch["item"], batch["text"], strict=True):
                coded = _coded(text, codes)
                whole = template_of(coded)[:2]
                inside = (a[1:] for a in template_of(_coded(f"1 {text or ''}", codes))[:2])  # a unit may follow a number
                for word, slot in (whole, inside):
                    mixed, good = _windows(word, slot, size)
                    if not good.any():
                        continue
                    same = np.unique(slot, return_inverse=True)[1]  # renumbered below by first use
                    order = np.unique(same, return_index=True)[1][same]
                    template = np.uint64(xxhash.xxh64_intdigest(word.tobytes() + order.tobytes()))
                    out.append((key, template.astype(np.int64), slot.view(np.int64), np.flatnonzero(good),
                                mixed[good].view(np.int64), None))
                length = min(size, len(_plain_windows(coded, [1])[1]))
                if length:
                    plain = _plain_windows(coded, [length])[length]
                    template = np.uint64(xxhash.xxh64_intdigest(plain.tobytes()))
                    out.append((key, template.astype(np.int64), [], np.arange(len(plain)), plain.view(np.int64), length))
            found = pd.DataFrame(out, columns=["item", "template", "item_slots", "at", "window", "plain"])
            found = found.astype({"item": "Int64", "plain": "Int64"})
            yield found

    return benchmark.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text")).mapInPandas(
        cut, "item long, template long, item_slots array<long>, at array<int>, window array<long>, plain int").select(
        "item", "template", "item_slots", F.arrays_zip("at", "window").alias("windows"), "plain").distinct()


def _window_filter(index: DataFrame) -> np.ndarray:
    """A Bloom filter of the windows in ``index``, 32 MB for any number of them. The places of a
    hash are three spans of its bits."""
    chunk = 8 * 4096  # bits in a bitmap of Spark
    places = [F.shiftrightunsigned("window", shift).bitwiseAND(F.lit(_FILTER_BITS - 1)) for shift in _FILTER_SHIFTS]
    place = index.select(F.explode(F.array(*places)).alias("place"))
    parts = place.groupBy(F.expr(f"place DIV {chunk}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % chunk).alias("bits"))
    held = np.zeros((_FILTER_BITS // chunk, chunk // 8), np.uint8)
    for part, bits in parts.collect():
        held[part] = np.frombuffer(bits, np.uint8)
    return held.reshape(-1)


def _document_windows(docs: DataFrame, id_col: str, text_col: str, size: int, plain_sizes: list[int],
                      wanted: np.ndarray | None = None, likely: np.ndarray | None = None,
                      most_rows: int = 50_000) -> DataFrame:
    """Windows of the whole texts: ``id``, ``body`` (a hash of the text), ``at``, ``window`` and
    ``slots``, the placeholder values. Where the first or last placeholder joins several names,
    ``heads`` has the values of its endings and ``tails`` those of its beginnings. Windows of
    plain words, of each of ``plain_sizes``, follow once per text and without values. With
    ``wanted``, a sorted array of hashes, only windows among them; with ``likely``, a filter of
    hashes, these and a few others. A task passes windows on once it holds over ``most_rows``."""
    present = None
    if wanted is not None:
        present = np.zeros(1 << 22, bool)
        present[(wanted & np.uint64(len(present) - 1)).astype(np.int64)] = True

    def among_wanted(mixed: np.ndarray) -> np.ndarray:
        """Places of the windows to look up."""
        if likely is not None:
            at = np.arange(len(mixed))
            for shift in _FILTER_SHIFTS:
                place = (mixed[at] >> np.uint64(shift) & np.uint64(_FILTER_BITS - 1)).astype(np.int64)
                at = at[likely[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0]
            return at
        if present is None:
            return np.arange(len(mixed))
        at = np.flatnonzero(present[(mixed & np.uint64(len(present) - 1)).astype(np.int64)])
        return at[wanted[np.minimum(np.searchsorted(wanted, mixed[at]), len(wanted) - 1)] == mixed[at]]

    def table(out: list[pd.DataFrame]) -> pd.DataFrame:
        found = pd.concat(out).reindex(columns=["id", "body", "at", "window", "slots", "heads", "tails"])
        found["id"] = found["id"].astype("Int64")
        return found.astype({c: object for c in ("slots", "heads", "tails")}).where(found.notna(), None).astype({"id": "Int64"})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            out, held = [], 0
            for key, text in zip(batch["id"], batch["text"], strict=True):
                if held > most_rows:
                    yield table(out)
                    out, held = [], 0
                coded = _coded(text, codes)
                word, slot, names, first = template_of(coded)
                body = np.uint64(xxhash.xxh64_intdigest(word.tobytes() + slot.tobytes())).astype(np.int64)
                for mixed in _plain_windows(coded, plain_sizes).values():
                    once, at = np.unique(mixed[places := among_wanted(mixed)], return_index=True)
                    if len(once):
                        out.append(pd.DataFrame({"id": key, "body": body, "at": places[at], "window": once.view(np.int64)}))
                        held += len(once)
                mixed, good = _windows(word, slot, size)
                at = among_wanted(mixed)
                at = at[good[at]]
                if not len(at):
                    continue
                held += len(at)
                ends = np.append(first[1:], len(names))
                joined = ends - first > 1
                out.append(pd.DataFrame({
                    "id": key, "body": body,
                    "at": at, "window": mixed[at].view(np.int64),
                    "slots": list(slot[at[:, None] + np.arange(size)].view(np.int64)),
                    "heads": [np.cumsum(names[first[k]:ends[k]][::-1]).view(np.int64) if joined[k] else None
                              for k in at],
                    "tails": [np.cumsum(names[first[k]:ends[k]]).view(np.int64) if joined[k] else None
                              for k in at + size - 1]}))
            if out:
                yield table(out)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, "id long, body long, at int, window long, slots array<long>, heads array<long>, tails array<long>")


def _covered(readings: list, item_slots: list[int], size: int) -> tuple[int, int]:
    """How many windows of an item the readings cover, and how many those without a changed value do."""
    found, copied = set(), set()
    for reading in readings:
        stands_for, consistent, equal = {}, True, set()
        for window in reading:
            at, same = window["item_at"], True
            for k, value in enumerate(item_slots[at:at + size]):
                if not value:
                    continue
                options = {window["slots"][k]}
                if at + k == 0 and window["heads"] is not None:
                    options = set(window["heads"])
                elif at + k == len(item_slots) - 1 and window["tails"] is not None:
                    options = set(window["tails"])
                same = same and value in options
                stands_for[value] = stands_for.get(value, options) & options
                consistent = consistent and bool(stands_for[value])
            if same:
                equal.add(at)
        every = {window["item_at"] for window in reading}
        found |= every if consistent else equal
        if equal == every:
            copied |= every
    return len(found), len(copied)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", size: int = 5, coverage: float = 0.8,
                         most_in_memory: int = 2_000_000) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``covered``, the share
    of the item's windows found, and ``changed``, whether a value differs from the item's.

    Items that share a template are searched for once, and each is reported with its own ``changed``.
    Copies are found in any letter case. An item of up to ``size`` words is found only as it is,
    wherever its words follow each other. NULL and empty texts contain nothing. Repeated rows of a
    document are reported once. Up to ``most_in_memory`` items and windows are sent to every task;
    beyond that, tasks get a filter of fixed size that leaves out nearly all windows of documents
    that no item has, and the others are joined with the items by a shuffle, with the same result.
    """
    items = checkpointed(_item_templates(benchmark, item_col, text_col, size))
    index = checkpointed(items.dropDuplicates(["template"]).select(
        "template", F.size("windows").alias("of"), F.inline("windows").alias("item_at", "window")))
    plain_sizes = sorted(r["plain"] for r in items.select("plain").distinct().collect() if r["plain"])  # at most ``size``
    items = items.select("template", "item", "item_slots")
    wanted = likely = None
    if index.count() + items.count() <= most_in_memory:
        wanted = np.sort(index.select("window").distinct().toPandas()["window"].to_numpy(np.int64).view(np.uint64))
        index, items = F.broadcast(index), F.broadcast(items)
        if not len(wanted):
            docs, wanted = docs.limit(0), None
    else:
        likely = _window_filter(index)
    hits = _document_windows(docs, id_col, text_col, size, plain_sizes, wanted, likely).join(index, "window")
    reading = F.array_sort(F.collect_set(F.struct("item_at", "slots", "heads", "tails")))
    readings = (hits.groupBy("id", "body", "template", "of", (F.col("at") - F.col("item_at")).alias("shift"))
                .agg(reading.alias("reading"))
                .groupBy("id", "body", "template", "of").agg(F.collect_set("reading").alias("readings"))
                .where(F.size(F.array_distinct(F.flatten("readings")["item_at"])) >= coverage * F.col("of")))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = [_covered(r, list(s), size) for r, s in zip(rows["readings"], rows["item_slots"], strict=True)]
            found, copied = np.array(counts, np.int64).reshape(-1, 2).T / rows["of"].to_numpy()
            yield rows[["id", "body", "item"]].astype({"id": "Int64", "item": "Int64"}).assign(
                covered=found, copied=copied >= coverage)[found >= coverage]

    # of the two forms of an item the one that fits better tells whether a value differs
    best = (readings.join(items, "template").select("id", "body", "item", "of", "readings", "item_slots")
            .mapInPandas(judge, "id long, body long, item long, covered double, copied boolean")
            .groupBy("id", "body", "item").agg(F.max(F.struct("covered", "copied")).alias("best")))
    return best.groupBy("id", "item").agg(
        F.max("best.covered").alias("covered"), F.min(~F.col("best.copied")).alias("changed")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "covered", "changed")
