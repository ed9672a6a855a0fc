import random

import numpy as np
import pytest

from aislewise.llm.jobs import run_summary
from aislewise.llm.repeats import find_runs, repeated_runs


def by_definition(words, least_length, least_repeats):
    """Try every period at every place; keep a stretch only with its smallest period."""
    n, found = len(words), {}
    for period in range(1, n // least_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least_length, least_repeats * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(8))
def test_equals_trying_every_period(seed):
    rng = random.Random(seed)
    for _ in range(150):
        n, letters = rng.randrange(1, 80), rng.choice([1, 2, 3, 5])
        words = [rng.randrange(letters) for _ in range(n)]
        a, p = rng.randrange(n), rng.randrange(1, 9)
        words = words[:a] + [words[a + k % min(p, n - a)] for k in range(n - a)]
        limits = rng.choice([(6, 4), (2, 2), (5, 3)])
        numbers = np.unique(words, return_inverse=True)[1].astype(np.int64)
        assert find_runs(numbers, *limits) == by_definition(words, *limits)


def test_texts(spark):
    line = "to be or not "
    texts = {1: line * 5 + "end", 2: None, 3: " \n", 4: "a a a a a", 5: "A a a a a a a", 6: "x\u00a0y " * 6,
             7: " ".join(map(str, range(30_000))) + " no" * 70_000, 8: line * 5 + "end"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.r for r in docs.select("doc_id", repeated_runs("text", batch_words=20).alias("r")).collect()}
    assert [tuple(r) for r in got[1].runs] == [(0, 20, 4)] and got[1].collapsed == "to be or not end"
    assert got[8] == got[1]
    assert [got[k].runs for k in (2, 3, 4)] == [[]] * 3 and [got[k].collapsed for k in (2, 3, 4)] == ["", "", "a a a a a"]
    assert [tuple(r) for r in got[5].runs] == [(1, 6, 1)] and got[5].collapsed == "A a"
    assert [tuple(r) for r in got[6].runs] == [(0, 6, 1)] and got[6].collapsed == "x\u00a0y"
    assert [tuple(r) for r in got[7].runs] == [(30_000, 70_000, 1)] and got[7].collapsed.endswith("29999 no")
    assert docs.limit(0).select(repeated_runs("text")).count() == 0


def test_summary_names_the_run_with_most_repeats(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 7 + "d e " * 4, "clash"), (2, None, "clash")],
                                 "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in run_summary(docs).collect()}
    assert tuple(rows[1])[1:6] == (3, 8, 7, 1, 7000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2].runs_sha256 == rows[2].collapsed_sha256
