"""Feature drift against the definition, value by value."""

import random

import pytest

from aislewise import jobs
from aislewise.operators.drift import feature_drift
from aislewise.plans import reorder


def by_definition(training, scoring):
    if not training or not scoring:
        return None
    return max(abs(sum(x <= v for x in training) / len(training) - sum(x <= v for x in scoring) / len(scoring))
               for v in training + scoring)


@pytest.mark.parametrize("ranges", [1, 3, 1024])
def test_largest_difference_of_the_distributions(spark, ranges):
    rng = random.Random(ranges)
    rows = [(k % 3 == 0, rng.randrange(9), rng.choice([None, float("nan"), rng.gauss(k % 3, 1)]), 5,
             None if k % 3 else 1.0, k % 3 == 0) for k in range(400)]
    df = spark.createDataFrame(rows,
                               "scoring boolean, a int, b double, same int, one_side double, apart boolean").selectExpr("*", "int(apart) AS far")
    got = {r.feature_name: r for r in feature_drift(df, ["a", "b", "same", "one_side", "far"], "scoring",
                                                    ranges=ranges).collect()}
    for i, name in ((1, "a"), (2, "b")):
        sides = [[r[i] for r in rows if r[0] == side and r[i] is not None and r[i] == r[i]]
                 for side in (False, True)]
        assert got[name].drift == pytest.approx(by_definition(*sides))
        assert (got[name].training_rows, got[name].scoring_rows) == tuple(map(len, sides))
        assert got[name].training_mean == pytest.approx(sum(sides[0]) / len(sides[0]))
    assert got["same"].drift == 0 and not got["same"].drifted and got["far"].drift == 1 and got["far"].drifted
    one = got["one_side"]
    assert (one.training_rows, one.training_mean, one.drift,
            one.drifted) == (0, None, None, None) and one.scoring_mean == 1


def test_rows_are_read_once_for_all_figures(spark, tmp_path):
    spark.createDataFrame([(True, 1.0), (True, None), (False, 2.0), (False, 2.0), (None, 9.0)],
                          "scoring boolean, a double").write.parquet(f"{tmp_path}/rows")
    found = feature_drift(spark.read.parquet(f"{tmp_path}/rows"), ["a"], "scoring")
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("a", 2, 1, 2.0, 1.0, 1.0, True)]


def test_every_reorder_feature_is_reported(spark, sf0001):
    rows = jobs.reorder_feature_drift(spark, sf0001).collect()
    assert sorted(r.feature_name
                  for r in rows) == sorted(reorder.FEATURES) and all(0 <= r.drift <= 1 for r in rows)
