"""Runs of consecutively repeated words in texts.

A run is a stretch of words in which words one period apart are equal and which no neighbouring
word extends. Its start and the place one period later begin equal passages with different words
to their left and right: a maximal pair. Such pairs are read off the tree of LCP intervals
(groups of suffixes by the length of their common beginning), from the longest to the shortest.
An interval lists its places in text order, each with the class of the word to its left. Where
two intervals merge, places of the shorter list look up their neighbours in the longer one, and a
pair of different classes, close enough together, is a run of exactly the pair's extent.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEMA = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
Run = tuple[int, int, int]  # place of the first word, length, period


def _ranks(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and per power of two the rank of the passage of that length at each place."""
    n, step = len(words), 1
    ranks = [words]
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:n - step] = ranks[-1][step:] + 1
        pairs = ranks[-1] * np.int64(n + 1) + ahead
        order = np.argsort(pairs)
        new = np.empty(n, np.int64)
        new[order] = np.concatenate(([0], np.cumsum(np.diff(pairs[order]) != 0)))
        if new[order[-1]] == n - 1:
            return order, ranks
        ranks.append(new)
        step *= 2


def _common(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Words shared by the beginnings of each suffix and the next one in order."""
    a, b, n = order[:-1].copy(), order[1:].copy(), len(order)
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = (np.maximum(a, b) < n).nonzero()[0]
        step = step[ranks[level][a[step]] == ranks[level][b[step]]]
        for moved in (a, b, shared):
            moved[step] += 1 << level
    return shared


def find_runs(words: np.ndarray, least_length: int = 6, least_repeats: int = 4) -> list[Run]:
    """Every run of at least ``least_length`` words and ``least_repeats`` periods, by start, then
    period. ``words`` holds a number from 0 to len(words) - 1 for each word, equal for equal words."""
    if len(words) < least_length:
        return []
    order, ranks = _ranks(words)
    shared = _common(order, ranks)
    found: list[Run] = []
    left = [-1, *words.tolist()]

    def pair(a: int, b: int, common: int) -> None:
        period = b - a
        if (period * (least_repeats - 1) <= common and common + period >= least_length
                and (a == 0 or left[a] != left[b])):
            found.append((a, common + period, period))

    def merge(one: list[int], two: list[int], common: int) -> list[int]:
        few, many = (one, two) if len(one) < len(two) else (two, one)
        for k, place in enumerate(few):  # only places with none between them can be one period apart
            at = bisect_left(many, place)
            if at and (not k or few[k - 1] < many[at - 1]):
                pair(many[at - 1], place, common)
            if at < len(many) and (k + 1 == len(few) or many[at] < few[k + 1]):
                pair(place, many[at], common)
        if len(few) < 4:
            for place in few:
                insort(many, place)
        else:
            many.extend(few)
            many.sort()
        return many

    # a pair one period apart shares all but that period, so shorter intervals hold no run
    least = max(1, min(max(least_length - p, p * (least_repeats - 1)) for p in range(1, least_length + 1)))
    open_: list[tuple[int, list[int]]] = []
    near = (shared >= least).nonzero()[0]
    last = -2
    for k, common in zip(near.tolist(), shared[near].tolist(), strict=True):
        if k != last + 1:
            while open_:
                above, places = open_.pop()
                held = merge(places, held, above)
            held = [int(order[k])]
        while open_ and open_[-1][0] > common:
            above, places = open_.pop()
            held = merge(places, held, above)
        if open_ and open_[-1][0] == common:
            held = merge(open_.pop()[1], held, common)
        open_.append((common, held))
        held, last = [int(order[k + 1])], k
    while open_:
        above, places = open_.pop()
        held = merge(places, held, above)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeating(words: np.ndarray, text: np.ndarray, span: int) -> np.ndarray:
    """The texts in which some passage of ``span`` words occurs twice, and perhaps a few others."""
    if len(words) < span:
        return np.empty(0, np.int64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    passage = np.zeros(len(words) - span + 1, np.uint64)
    for k in range(span):
        passage = (passage ^ (passage >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[k:k + len(passage)]
    whole = (text[:len(passage)] == text[span - 1:]).nonzero()[0]
    passage = passage[whole] ^ (text[whole].astype(np.uint64) * np.uint64(0x94D049BB133111EB))
    order = np.argsort(passage)
    again = order[1:][np.diff(passage[order]) == 0]
    return np.unique(text[whole[again]])


def _collapsed(words: list[bytes], runs: list[Run]) -> str:
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(w for w, k in zip(words, kept.tolist(), strict=True) if k).decode()


def repeated_runs(text: Column | str, least_length: int = 6, least_repeats: int = 4,
                  batch_words: int = 500_000) -> Column:
    """Struct of ``runs``, all runs of a text by start, then period, and ``collapsed``, its words
    joined by one space, each run reduced to its first period.

    Words are separated by ASCII white space and numbered from 0. A run's period is the smallest
    one, its length at least ``least_length`` words and ``least_repeats`` periods. Runs may
    overlap; a word stays only if none drops it. NULL and wordless texts have no runs and
    collapse to an empty text. Each text is taken whole; ``batch_words`` only sets how many words
    of several texts are looked through together.
    """
    if least_length < 2 or least_repeats < 2:
        raise ValueError("a run needs at least two words and two periods")
    # one period apart, the words of a run repeat over at least this many words
    span = max(1, min(max(least_length - p, p * (least_repeats - 1)) for p in range(1, least_length + 1)))

    def group(texts: list[list[bytes]]) -> Iterator[tuple[list[Run], str]]:
        numbers = pd.factorize(np.array([w for ws in texts for w in ws], object))[0]
        ends = np.cumsum([len(ws) for ws in texts])
        runs: dict[int, list[Run]] = {}
        for k in _repeating(numbers, np.repeat(np.arange(len(texts)), [len(ws) for ws in texts]), span).tolist():
            own = numbers[ends[k] - len(texts[k]):ends[k]]
            runs[k] = find_runs(np.unique(own, return_inverse=True)[1].astype(np.int64), least_length, least_repeats)
        for k, words in enumerate(texts):
            yield runs.get(k, []), _collapsed(words, runs[k]) if runs.get(k) else b" ".join(words).decode()

    @F.pandas_udf(SCHEMA)
    def of(texts: pd.Series) -> pd.DataFrame:
        found, waiting, count = [], [], 0
        for value in texts:
            waiting.append((value or "").encode().split())
            count += len(waiting[-1])
            if count >= batch_words:
                found.extend(group(waiting))
                waiting, count = [], 0
        found.extend(group(waiting))
        return pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
                                      for runs, _ in found], "collapsed": [text for _, text in found]})

    return of(text)
