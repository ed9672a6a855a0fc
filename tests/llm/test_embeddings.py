import numpy as np
import pytest

from aislewise.llm.embeddings import MultiIndex, near_duplicate_vectors


def brute(rows, threshold):
    ids, n, root = [r[0] for r in rows], {}, {r[0]: r[0] for r in rows}

    def unit(v):
        if v is None or not len(v) or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, float) / max(abs(x) for x in v)
        return v / np.linalg.norm(v)

    units = [unit(r[1]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if units[i] is not None and units[j] is not None
             and rows[i][2] is not None and rows[i][2] == rows[j][2] and len(units[i])
             == len(units[j]) and units[i] @ units[j] >= threshold]
    for i, j in links:
        n[ids[i]], n[ids[j]] = n.get(ids[i], 0) + 1, n.get(ids[j], 0) + 1
    for _ in rows:
        before = dict(root)
        for i, j in links:
            root[ids[i]] = root[ids[j]] = min(root[ids[i]], root[ids[j]])
        if before == root:
            break
    return {k: (n.get(k, 0), root[k]) for k in ids}


@pytest.mark.parametrize("block", [7, 1024])
def test_links_equal_all_pairs_comparison(spark, block):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(25):
        base = rng.normal(size=16)
        for k in range(rng.integers(1, 25)):
            rows.append([len(rows), (base + rng.normal(size=16) * 0.1 * (k > 2)).tolist(),
                         int(rng.integers(0, 2))])
    odd = [None, [], [0.0] * 16, [1.0, None, *[0.0] * 14], [float("nan")] * 16, [float("inf"), *[1.0] * 15],
           [1e200] * 16, [1e-200] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows += [[len(rows) + i, v, 0] for i, v in enumerate(odd)] + [[900, rows[0][1], None],
                                                                  [901, rows[0][1], None]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows],
                                 "vec_id long, embedding array<double>, label int, n_links string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(docs, block=block, recall=1.0)
           .collect()}
    want = brute(rows, 0.93)
    assert set(got) == set(want)
    pairs = sum(n for n, _ in want.values())
    assert sum(n for n, _ in got.values()) >= 0.98 * pairs and all(got[k][0] <= want[k][0] for k in want)
    assert sum(got[k] == want[k] for k in want) >= 0.97 * len(want)
    assert all(got[k] == want[k] for k in want if k >= len(rows) - 12)


def test_visits_reach_the_target_recall():
    rng = np.random.default_rng(5)
    sample = rng.normal(size=(4000, 32))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    index = MultiIndex.fit(sample, 12, 0.93, 0.95)
    x = sample[2000:]
    noise = rng.normal(size=x.shape)
    noise -= (noise * x).sum(1, keepdims=True) * x
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    near = 0.93 * x + (1 - 0.93 ** 2) ** 0.5 * noise
    assert 0.92 < (index.cells(x, index.visits) == index.cells(near, 1)).any(1).mean() and index.visits < 144
    both = index.cells(x[:50], 144)  # all cells once, in the order of distance
    assert (np.sort(both, 1) == np.arange(144)).all()


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (2, [0.0, 1.0], 1),
                                  (None, [0.0, 1.0], 1)], "vec_id long, embedding array<float>, label int")
    got = sorted(map(tuple, near_duplicate_vectors(rows).collect()), key=str)
    assert got == sorted([(4, 1, 4, True), (4, 1, 4, True), (2, 1, 2, True), (None, 1, 2, False)], key=str)
    assert near_duplicate_vectors(rows.limit(0)).count() == 0
    assert near_duplicate_vectors(rows.selectExpr("vec_id", "CAST(NULL AS array<float>) embedding",
                                                  "label")).count() == 4
