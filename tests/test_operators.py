import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from aislewise.operators import cleaning, encoding, evaluation, profiling, sampling
from aislewise.sources.schemas import ORDERS


def test_dedupe_column_names_keeps_first_or_last(spark):
    df = spark.createDataFrame([(1, "a", 2, "b", 3)], ["k", "x", "k", "y", "z"])
    first = cleaning.dedupe_column_names(df, "first")
    last = cleaning.dedupe_column_names(df, "last")
    assert first.columns == ["k", "x", "y", "z"] and tuple(first.first()) == (1, "a", "b", 3)
    assert last.columns == ["x", "k", "y", "z"] and tuple(last.first()) == ("a", 2, "b", 3)
    triple = spark.createDataFrame([(1, 2, 3)], ["k", "k", "k"])
    assert cleaning.dedupe_column_names(triple).columns == ["k", "k", "k"]
    with pytest.raises(ValueError):
        cleaning.dedupe_column_names(df, "middle")


def test_cast_columns_turns_bad_text_into_null(spark):
    text = spark.createDataFrame(
        [("1", "7", "prior", "3", "2", "9", "9.0"),
         ("x", "7", "test", "3.5", "", "25", "n/a"),
         (None, None, None, None, None, None, None)],
        ", ".join(f"{f.name} string" for f in ORDERS.fields))
    out = cleaning.cast_columns(text, ORDERS)
    assert out.schema == ORDERS
    rows = [tuple(r) for r in out.collect()]
    assert rows[0] == (1, 7, "prior", 3, 2, 9, 9.0)
    assert rows[1] == (None, 7, "test", None, None, 25, None)
    assert rows[2] == (None,) * 7


def test_drop_null_rows_drops_nan_too(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (None, 3.0), (4, None), (1, 1.0)],
                               "a int, b double")
    assert sorted(tuple(r) for r in cleaning.drop_null_rows(df).collect()) == [(1, 1.0), (1, 1.0)]


def test_fill_nulls_keeps_type(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 0)], "a int, reordered int")
    out = cleaning.fill_nulls(df, {"reordered": 0})
    assert out.schema["reordered"].dataType.simpleString() == "int"
    assert [r.reordered for r in out.orderBy("a").collect()] == [0, 1, 0]


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 20000).withColumn("v", F.col("id") * 3)
    a = sampling.train_test_split(df, seed=200)
    b = sampling.train_test_split(df.repartition(17), seed=200)
    ra = dict((r.id, r.split) for r in a.collect())
    rb = dict((r.id, r.split) for r in b.collect())
    assert ra == rb and len(ra) == 20000
    share = sum(1 for s in ra.values() if s == "train") / 20000
    assert abs(share - 0.7) <= 3 * (0.21 / 20000) ** 0.5


def test_split_of_mostly_one_repeated_row_keeps_its_shares(spark):
    df = spark.range(0, 2000).select(F.when(F.col("id") < 1700, 0).otherwise(F.col("id")).alias("v"),
                                     F.lit(None).cast("string").alias("w"))
    split = sampling.train_test_split(df)
    counts = sorted(map(tuple, split.groupBy("v", "split").count().collect()))
    assert counts == sorted(map(tuple,
                                sampling.train_test_split(df.repartition(13)).groupBy("v", "split").count()
                                .collect()))
    train = sum(n for _, part, n in counts if part == "train")
    assert sum(n for _, _, n in counts) == 2000 and abs(train / 2000 - 0.7) <= 3 * (0.21 / 2000) ** 0.5
    halves = sampling.train_test_split(df, {"a": 1, "b": 1}).groupBy("split").count().collect()
    assert {r.split for r in halves} == {"a", "b"} and all(r["count"] > 850 for r in halves)


def test_copies_are_numbered_across_chunks(spark):
    df = spark.createDataFrame([(k,) for k in [1] * 25 + [2] * 3 + [None] * 2], "k int")
    got = sorted((r.k or 0, r.n) for r in sampling.numbered_copies(df, "n", chunk=4).collect())
    assert got == [(0, 0), (0, 1)] + [(1, i) for i in range(25)] + [(2, i) for i in range(3)]


def test_cap_rows_is_exact_and_repeatable(spark):
    df = spark.range(0, 5000).withColumn("v", F.col("id") % 11)
    capped = sampling.cap_rows(df, 1234, seed=3, key=["id"])
    ids = [r.id for r in capped.collect()]
    assert len(ids) == 1234 and len(set(ids)) == 1234
    again = [r.id for r in sampling.cap_rows(df.repartition(7), 1234, seed=3, key=["id"]).collect()]
    assert sorted(ids) == sorted(again)
    assert sampling.cap_rows(df, 10000).count() == 5000
    assert sampling.cap_rows(df, 0).count() == 0


def test_cap_rows_keeps_rows_in_one_pass(spark, tmp_path):
    spark.range(3000).write.parquet(f"{tmp_path}/rows")
    capped = sampling.cap_rows(spark.read.parquet(f"{tmp_path}/rows"), 700)
    assert capped._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert capped.distinct().count() == capped.count() == 700


def test_cap_rows_is_exact_for_repeated_and_null_keys(spark):
    df = spark.createDataFrame([(k if k else None, v) for k in range(6) for v in range(5)], "k int, v int")
    every = {tuple(r) for r in df.collect()}
    for n in (1, 5, 7, 10, 29, 30, 31):
        rows = [tuple(r) for r in sampling.cap_rows(df, n, key=["k"]).collect()]
        assert len(rows) == len(set(rows)) == min(n, 30) and set(rows) <= every
        assert len({k for k, _ in rows}) == -(-len(rows) // 5)
    assert sampling.cap_rows(df.limit(0), 3).count() == 0


def test_first_row_keeps_schema_with_nulls(spark):
    df = spark.createDataFrame([(None, None)], "a string, b double")
    out = sampling.first_row(df)
    assert out.schema == df.schema and out.count() == 1


def test_table_profile_matches_direct_aggregates(spark):
    df = spark.createDataFrame([(1, 2.0, "x"), (3, None, "y"), (None, 5.0, None), (10, 9.0, "z")],
                               "a int, b double, c string")
    prof = {r.column_name: r for r in profiling.table_profile(df).collect()}
    assert prof["a"].n_values == 3 and prof["a"].n_nulls == 1
    assert prof["a"].min == 1.0 and prof["a"].max == 10.0
    assert abs(prof["a"].mean - 14 / 3) < 1e-9
    assert abs(prof["b"].stddev - df.agg(F.stddev_samp("b")).first()[0]) < 1e-9
    assert prof["c"].n_values == 3 and prof["c"].mean is None
    one = profiling.table_profile(spark.createDataFrame([(1,)], "a int")).first()
    assert one.stddev is None


def test_class_balance_orders_smallest_first(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (1,), (0,), (2,)], "y int")
    assert [tuple(r) for r in profiling.class_balance(df, "y").collect()] == [(2, 1), (1, 2), (0, 3)]


def _predictions(spark):
    # Made-up labels and predictions covering all confusion cells.
    rows = [(0.0, 0.0)] * 50 + [(0.0, 1.0)] * 10 + [(1.0, 1.0)] * 25 + [(1.0, 0.0)] * 15 + [(2.0, 0.0)] * 3
    return spark.createDataFrame(rows, "label double, prediction double")


def test_metrics_match_spark_evaluator(spark):
    df = _predictions(spark)
    f1 = evaluation.weighted_f1(df).first()
    acc = evaluation.accuracy(df).first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert abs(f1.weighted_f1 - ev.evaluate(df, {ev.metricName: "f1"})) < 1e-12
    assert abs(f1.test_error - (1 - f1.weighted_f1)) < 1e-12
    assert abs(acc.accuracy - ev.evaluate(df, {ev.metricName: "accuracy"})) < 1e-12
    assert acc.n_rows == 103


def test_category_index_follows_string_indexer(spark):
    df = spark.createDataFrame(
        [("b", 1), ("a", 0), ("b", 1), ("c", 0), ("a", 1), ("B", 0), ("d", 1)], "s string, n int")
    table = encoding.category_index_table(df, ["s", "n"])
    for col in ("s", "n"):
        labels = StringIndexer(inputCol=col, outputCol="i").fit(
            df.withColumn(col, F.col(col).cast("string"))).labelsArray[0]
        got = [r.value for r in table.where(F.col("column_name") == col).orderBy("category_index").collect()]
        assert got == list(labels)


def test_one_hot_drops_last_category(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x"), (4, "z"), (5, "x"), (6, "y")], "id int, c string")
    out = {r.id: r.encoded for r in encoding.one_hot_array(df, "c", ["id"]).collect()}
    assert out[1] == [1.0, 0.0] and out[2] == [0.0, 1.0] and out[4] == [0.0, 0.0]


def test_feature_array_is_null_when_a_feature_is(spark):
    df = spark.createDataFrame([(1, 2, 0.5), (2, None, 0.1)], "k int, a int, b double")
    out = {r.k: r.features for r in encoding.feature_array(df, ["a", "b"], ["k"]).collect()}
    assert out == {1: [2.0, 0.5], 2: None}


def test_hot_key_split_join_equals_plain_join(spark):
    from aislewise.operators.joins import join_splitting_hot_keys
    # One made-up key holds most rows; a few keys have no partner; one partner has no rows.
    large = spark.createDataFrame([(1, i) for i in range(500)] + [(k, k) for k in range(2, 40)]
                                  + [(99, 0), (None, 1)], "k int, v int")
    small = spark.createDataFrame([(k, k * 10, 500 if k == 1 else 1) for k in range(1, 45)],
                                  "k int, attr int, weight int")
    for hot in (0, 1, 3, 100):
        got = sorted(tuple(r) for r in join_splitting_hot_keys(large, small, ["k"], "weight", hot)
                     .select("k", "v", "attr", "weight").collect())
        want = sorted(tuple(r) for r in large.join(small, ["k"]).select("k", "v", "attr", "weight").collect())
        assert got == want


def test_cap_rows_narrows_in_several_rounds(spark):
    df = spark.range(0, 20000).withColumn("v", F.col("id") % 13)
    small = sampling.cap_rows(df, 7777, seed=5, key=["id"], buckets=8, final_rows=50)
    ids = sorted(r.id for r in small.collect())
    assert len(ids) == 7777 and len(set(ids)) == 7777
    full = sampling.cap_rows(df, 7777, seed=5, key=["id"])
    assert ids == sorted(r.id for r in full.collect())
    # The kept rows are exactly those with the smallest hashes.
    from aislewise.functions.columns import hash_rank
    ranked = sorted((r.h, r.id) for r in df.select("id", hash_rank(5, "id").alias("h")).collect())
    assert ids == sorted(i for _, i in ranked[:7777])


def test_hot_key_salted_join_equals_plain_join(spark):
    from aislewise.operators.joins import hottest, join_salting_hot_keys
    # One made-up key holds most rows, with repeated identical rows; some keys have no partner.
    large = spark.createDataFrame([(1, i % 7) for i in range(600)] + [(k, k) for k in range(2, 40)]
                                  + [(99, 0), (None, 1)], "k int, v int")
    small = spark.createDataFrame([(k, k * 10, 600 if k == 1 else 1) for k in range(1, 45)],
                                  "k int, attr int, weight int")
    want = sorted(tuple(r) for r in large.join(small, ["k"]).select("k", "v", "attr", "weight").collect())
    for hot, salts in ((0, 8), (1, 1), (1, 8), (3, 5), (100, 16)):
        hot_rows = hottest(small, ["k"], "weight", hot)
        got = sorted(tuple(r) for r in join_salting_hot_keys(large, small, ["k"], hot_rows, salts)
                     .select("k", "v", "attr", "weight").collect())
        assert got == want


def test_hot_key_salted_left_join_equals_plain_left_join(spark):
    from aislewise.operators.joins import hottest, join_salting_hot_keys
    # Made-up keys: one hot key, some keys without a partner, a NULL key.
    large = spark.createDataFrame([(1, i) for i in range(300)] + [(k, k) for k in range(2, 30)]
                                  + [(99, 0), (None, 1)], "k int, v int")
    small = spark.createDataFrame([(k, k * 10, 300 if k == 1 else 1) for k in range(1, 20)],
                                  "k int, attr int, weight int")
    want = sorted(map(str, large.join(small, ["k"], "left").select("k", "v", "attr").collect()))
    for hot, salts in ((1, 8), (5, 3), (100, 16)):
        hot_rows = hottest(small, ["k"], "weight", hot)
        got = sorted(map(str, join_salting_hot_keys(large, small, ["k"], hot_rows, salts, how="left")
                         .select("k", "v", "attr").collect()))
        assert got == want
