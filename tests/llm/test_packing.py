import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aislewise.llm.jobs import packed_sequences
from aislewise.llm.packing import pack, pack_documents, token_estimate


def tightest(sizes, sources, clusters, capacity, per_source):
    """Best fit by looking at every bin."""
    bins, out = [], [None] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        fits = [(b["left"], i) for i, b in enumerate(bins) if b["left"] >= sizes[k]
                and (clusters[k] is None or clusters[k] not in b["clusters"])
                and (sources[k] is None or b["sources"].count(sources[k]) < per_source)]
        if not fits:
            fits = [(capacity, len(bins))]
            bins.append({"left": capacity, "clusters": [], "sources": []})
        b = bins[min(fits)[1]]
        out[k] = (min(fits)[1], capacity - b["left"])
        b["left"] -= sizes[k]
        b["clusters"].append(clusters[k])
        b["sources"].append(sources[k])
    return out


@pytest.mark.parametrize("seed", range(6))
def test_equals_looking_at_every_bin(seed):
    rng = random.Random(seed)
    n = 300
    args = ([rng.randrange(0, 60) for _ in range(n)],
            [rng.choice(["a", "a", "a", "b", None]) for _ in range(n)],
            [rng.choice([1, 1, 2, None, *range(3, 90)]) for _ in range(n)], 100, 1 + seed % 3)
    assert pack(*args) == tightest(*args)


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    near = [" ".join(words), " ".join(words).upper(), "  ".join(words), " ".join(words) + " "]
    rows = [(k, t, f"s{k}") for k, t in enumerate(near)] + [(k, None, f"s{k}") for k in range(10, 16)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.bin_id for r in packed_sequences(spark, str(tmp_path)).collect()}
    assert len(got) == 10 and len({got[k] for k in range(4)}) == 4
    assert len({got[k] for k in range(10, 16)}) < 6


def test_every_token_once_and_no_conflict(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.choice([0, 3, 90, 400, 2000]), rng.choice(["hot", "hot", "s1", "s2", None]), "clash")
            for i in range(700)]
    rows += [(700 + i, "same text", "s3", "clash")
             for i in range(90)] + [(1, None, None, "clash"), (None, "no id", "hot", "clash"),
                                    (5, "z" * 40_000, "s1", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string")
    got = pack_documents(docs, token_estimate("text"), F.xxhash64("text"), capacity=128, per_source=2,
                         batch=250).collect()
    assert Counter(r.doc_id for r in got if r.piece == 0) == Counter(r[0] for r in rows)
    assert sum(r.tokens for r in got) == sum(-(-len(r[1] or "") // 4) for r in rows)
    bins = defaultdict(list)
    for r in got:
        bins[r.bin_id].append(r)
    source = {i: s for i, _, s, _ in rows if i != 5 and i != 1}
    for held in bins.values():
        at = 0
        for r in sorted(held, key=lambda r: (r.bin_start, r.tokens)):
            assert r.bin_start == at
            at += r.tokens
        assert at <= 128
        assert max(Counter(source.get(r.doc_id) for r in held if source.get(r.doc_id)).values(), default=0) <= 2
        assert sum((r.doc_id or 0) >= 700 for r in held) <= 1
    assert pack_documents(docs.limit(0), token_estimate("text"), F.lit(None)).count() == 0
