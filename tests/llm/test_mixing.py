import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aislewise.llm.mixing import mix_sources, repeating_weights, source_targets, word_count

SCHEMA = "doc_id long, source string, size long, slot string, key int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["hot", "hot", "hot", "b", "é", None]), rng.choice([0, 1, 7, 90, 900]), "clash", 1)
            for i in range(800)]
    rows += [(900, "tiny", 1, "clash", 1), (901, "long", 20_000, "clash", 1), (5, "b", 7, "clash", 1),
             (None, "b", 30, "clash", 1), (902, "b", None, "clash", 1), (903, "empty", 0, "clash", 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def targets(docs):
    return source_targets(docs, repeating_weights(docs, [3, 1, 2]), share=1.5, most_passes=2).cache()


def test_weights_repeat_in_code_point_order(docs):
    got = {r.source: r.weight for r in repeating_weights(docs, [3, 1, 2]).collect()}
    assert got == {"b": 3, "empty": 1, "hot": 2, "long": 3, "tiny": 1, "é": 2, None: 3}


def test_what_a_source_cannot_take_goes_to_the_others(spark):
    docs = spark.createDataFrame([(1, "a", 10), (2, "b", 100), (3, "c", 1000), (4, "d", 50)],
                                 "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), ("c", 1.0), ("unknown", 9.0)], "source string, weight double")
    got = {r.source: r.target for r in source_targets(docs, weights, 0.5, 2).collect()}
    assert got == {"a": 20, "b": 200, "c": 360, "d": 0}  # 580 in all: a and b are full, d has no weight
    assert {r.source: r.target for r in source_targets(docs, weights, 9.0, 2).collect()} == {
        "a": 20, "b": 200, "c": 2000, "d": 0}


def test_every_source_meets_its_target_and_spreads_over_the_mix(docs, targets):
    mix = mix_sources(docs, targets, block=50).collect()
    want = {r.source: r.target for r in targets.collect()}
    taken, places = defaultdict(int), defaultdict(list)
    for r in mix:
        taken[r.source] += r.words
        places[r.source].append(r.slot)
    assert {s: taken[s] for s in want} == {s: round(t) for s, t in want.items()}
    last = max(r.slot for r in mix)
    for source in ("hot", "b", None):
        half = sum(r.words for r in mix if r.source == source and r.slot <= last / 2) / taken[source]
        assert 0.48 < half < 0.52
    assert all(r.words <= 51 for r in mix if r.source == "hot")


def test_documents_are_used_whole_before_any_is_repeated(docs, targets):
    pieces = defaultdict(list)
    for r in mix_sources(docs.withColumn("id", F.struct("doc_id", F.monotonically_increasing_id())), targets, "id").collect():
        pieces[r.source, r.id, r["pass"]].append((r.first_word, r.words))
    for found in pieces.values():  # the pieces of a document follow each other without gaps
        found.sort()
        assert found[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(found, found[1:], strict=False))
    sizes = defaultdict(int)
    for r in docs.where("source = 'hot'").collect():
        sizes["hot"] += r.size
    again = sum(n for (s, _, p), found in pieces.items() if s == "hot" and p == 1 for _, n in found)
    first = sum(n for (s, _, p), found in pieces.items() if s == "hot" and p == 0 for _, n in found)
    assert again == 0 or first == sizes["hot"]


def test_same_mix_whatever_the_partitions(docs, targets):
    runs = [sorted(map(tuple, mix_sources(d, targets).where("doc_id IS NOT NULL").collect()), key=str)
            for d in (docs.repartition(1), docs.repartition(9))]
    assert runs[0] == runs[1]


def test_empty_tables_and_word_counts(spark, docs, targets):
    none = docs.limit(0)
    assert source_targets(none, repeating_weights(none, [1])).count() == 0
    assert mix_sources(none, targets.limit(0)).count() == 0
    texts = spark.createDataFrame([("a\tb  c d\n",), ("",), (" \n",), (None,)], "text string")
    assert [r[0] for r in texts.select(word_count("text")).collect()] == [3, 0, 0, 0]
