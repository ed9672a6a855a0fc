import random

from pyspark.sql import functions as F

from aislewise.llm.running import running_total


def test_sums_in_order_within_each_group(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", "hot", "a", None]), rng.randrange(400), rng.randrange(5)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, n int").select(F.struct("g").alias("g"), "k", "n")
    got = running_total(df.repartition(7), ["g"], ["k", "n"], F.col("n"), "before", "total").collect()
    assert len(got) == len(rows)
    for g in ("hot", "a", None):
        mine = sorted((r.k, r.n, r.before) for r in got if r.g.g == g)
        total, want = 0, []
        for k, n in sorted((k, n) for h, k, n in rows if h == g):
            want.append((k, n, total))
            total += n
        assert mine == want and {r.total for r in got if r.g.g == g} == {total}


def test_numbers_all_rows_without_a_group(spark):
    df = spark.range(500).selectExpr("-id AS id")
    got = running_total(df, [], ["id"], F.lit(1), "number", "of").orderBy("id").collect()
    assert [r.number for r in got] == list(range(500)) and {r.of for r in got} == {500}
    assert running_total(df.limit(0), [], ["id"], F.lit(1), "number", "of").count() == 0
