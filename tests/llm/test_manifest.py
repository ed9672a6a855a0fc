import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aislewise.llm.manifest import folded_root, merkle_manifest, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """Root of a list of digests, and for each its siblings from the lowest level up."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for j in run:
                for leaf in under[j]:
                    proofs[leaf] += "".join(nodes[i] for i in run if i != j)
        under = [sum((under[j] for j in run), []) for run in runs]
        nodes = [sha("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], proofs


def test_digest_tells_null_from_text_and_counts_bytes(spark):
    rows = spark.createDataFrame([(1, "é"), (2, None), (3, "-"), (None, "")], "a int, b string")
    assert [r[0] for r in rows.select(row_digest("a", "b")).collect()] == [
        sha("1:12:é"), sha("1:2-"), sha("1:31:-"), sha("-0:")]


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_equals_trees_built_row_by_row(spark, fanout):
    rng = random.Random(fanout)
    rows = [(rng.randrange(10_000), rng.choice(["hot"] * 9 + ["a", "é", "", None]), "clash") for _ in range(700)]
    rows += [(1, "single", "clash"), (None, "hot", "clash"), (None, "hot", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, source string, root string").withColumn("leaf", row_digest("doc_id", "source"))
    got = defaultdict(list)
    for r in merkle_manifest(df.repartition(5), fanout=fanout).withColumn("folded", folded_root("leaf")).withColumn(
            "proof", proof_digest()).collect():
        assert r.folded == r.root
        got[r.leaf].append((r.subroot, r.root, r.proof))
    groups = defaultdict(list)
    for doc_id, source, _ in rows:
        own = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source))
        groups[source].append((doc_id is not None, doc_id or 0, sha(own)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(groups[s])], fanout) for s in order}
    root, tops = tree([trees[s][0] for s in order], fanout)
    want = defaultdict(list)
    for source, top in zip(order, tops, strict=True):
        for (*_, leaf), proof in zip(sorted(groups[source]), trees[source][1], strict=True):
            want[leaf].append((trees[source][0], root, sha(proof + top)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_only_changed_rows_fail(spark):
    rows = spark.range(300).selectExpr("id AS doc_id", "CAST(id % 3 AS STRING) AS source", "repeat('x', CAST(id AS INT)) AS text")
    received = F.when(F.col("doc_id") % 50 == 7, F.lit("changed for the test")).otherwise(F.col("text"))
    df = rows.select(F.struct("doc_id", row_digest("doc_id", received).alias("seen")).alias("doc_id"), "source",
                     row_digest("doc_id", "text").alias("leaf"))
    failed = merkle_manifest(df).where(folded_root("doc_id.seen") != F.col("root"))
    assert sorted(r.doc_id.doc_id for r in failed.collect()) == [7, 57, 107, 157, 207, 257]


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    one = spark.range(1).selectExpr("id AS doc_id", "'a' AS source", "'digest' AS leaf")
    (row,) = merkle_manifest(one).collect()
    assert row.leaf == row.subroot == row.root == "digest" and row.path == []
    assert merkle_manifest(one.limit(0)).count() == 0
