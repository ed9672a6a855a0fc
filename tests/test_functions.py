from pyspark.sql import functions as F

from aislewise.functions import rounded_gap, safe_ratio, tenure_bucket, text_to_float, unit_hash


def test_tenure_bands_are_right_closed(spark):
    cases = [(-3, "Tenure_0-12"), (0, "Tenure_0-12"), (12, "Tenure_0-12"), (13, "Tenure_12-24"),
             (24, "Tenure_12-24"), (25, "Tenure_24-48"), (48, "Tenure_24-48"), (49, "Tenure_48-60"),
             (60, "Tenure_48-60"), (61, "Tenure_gt_60"), (72, "Tenure_gt_60"), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "tenure int")
    got = [r[0] for r in df.select(tenure_bucket("tenure")).collect()]
    assert got == [band for _, band in cases]


def test_charge_text_to_float(spark):
    cases = [("29.85", 29.85), (" 29.85 ", 29.85), ("1889.5", 1889.5), ("0", 0.0), (".5", 0.5),
             ("-3.25", -3.25), (" ", None), ("", None), ("  ", None), ("n/a", None),
             ("NaN", None), ("inf", None), ("12,5", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    out = df.select(text_to_float("t").alias("f"))
    assert out.schema["f"].dataType.simpleString() == "float"
    got = [r[0] for r in out.collect()]
    for (text, want), value in zip(cases, got):
        if want is None:
            assert value is None, text
        else:
            assert abs(value - want) < 1e-4, text


def test_rounded_gap_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(2.5, 0.0), (-2.5, 0.0), (0.3, 0.6), (10.0, 3.0), (None, 1.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(rounded_gap(F.col("a"), F.col("b"))).collect()]
    assert got[:2] == [3.0, -3.0]
    assert got[2] == 0.0 and got[3] == 7.0 and got[4] is None


def test_safe_ratio_gives_null_on_zero(spark):
    df = spark.createDataFrame([(3, 4), (1, 0)], "a int, b int")
    got = [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.75, None]


def test_unit_hash_is_in_range_and_depends_only_on_values(spark):
    df = spark.range(0, 2000).withColumn("k", F.col("id") % 7)
    a = df.select("id", unit_hash(5, "id", "k").alias("u"))
    b = df.repartition(13).select("id", unit_hash(5, "id", "k").alias("u"))
    ra = dict(a.collect())
    rb = dict(b.collect())
    assert ra == rb
    assert all(0.0 <= u < 1.0 for u in ra.values())
    other = dict(df.select("id", unit_hash(6, "id", "k")).collect())
    assert other != ra
