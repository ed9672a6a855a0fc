import tempfile

from pyspark.sql import functions as F

from aislewise.sources import csv


def _write(df, folder, mode="errorifexists"):
    (df.coalesce(1).write.mode(mode)
     .options(header=True, quote='"', escape='"', emptyValue="", nullValue="",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(folder))
    return folder


def test_strings_round_trip_keeps_awkward_text(spark):
    rows = [(1, "  Spaced Name ", 3, 4), (2, 'Says "hi", twice', None, 4),
            (3, "two\nlines", 5, None), (4, "Jalapeño AVOCADOS", 6, 7)]
    df = spark.createDataFrame(rows, "product_id long, product_name string, aisle_id long, department_id long")
    folder = _write(df, tempfile.mkdtemp(prefix="aislewise-csv-") + "/p")
    back = csv.read_csv_strings(spark, folder, multi_line=True)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string"] * 4
    got = sorted(tuple(r) for r in back.collect())
    want = sorted((str(a), b, None if c is None else str(c), None if d is None else str(d)) for a, b, c,
                  d in rows)
    assert got == want


def test_inferred_types(spark):
    rows = [("a", 0, 29.85, " "), ("b", 1, 56.95, "1889.5"), ("c", None, 20.0, "")]
    df = spark.createDataFrame(rows, "id string, flag int, m double, t string")
    back = csv.read_csv_inferred(spark, _write(df, tempfile.mkdtemp(prefix="aislewise-csv-") + "/c"))
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "int", "double", "string"]
    got = {r.id: r.t for r in back.collect()}
    assert got == {"a": " ", "b": "1889.5", "c": None}


def test_registering_twice_keeps_files(spark):
    root = tempfile.mkdtemp(prefix="aislewise-ext-")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "aisle_id long, aisle string")
    folder = _write(df, f"{root}/aisles")
    for _ in range(2):
        tables = csv.register_retail_tables(spark, {"aisles": folder}, "t_")
    assert spark.table("t_aisles").schema.simpleString() == "struct<aisle_id:string,aisle:string>"
    comments = [c.description for c in spark.catalog.listColumns("t_aisles")]
    assert all(comments)
    spark.sql("DROP TABLE t_aisles")
    assert csv.read_csv_strings(spark, folder).count() == 2
    tables = csv.register_retail_tables(spark, {"aisles": folder}, "t_")
    assert csv.table_row_counts(spark, tables).where(F.col("table_name") == "aisles").first().n_rows == 2


def test_table_names_must_be_identifiers(spark):
    import pytest
    with pytest.raises(ValueError):
        csv.register_csv_table(spark, "x; DROP TABLE y", "/nowhere", [("a", "b")])
    with pytest.raises(ValueError):
        csv.register_csv_table(spark, "ok_name", "/nowhere", [("a b", "c")])


def test_tables_with_their_own_data_are_refused(spark):
    import pytest
    spark.range(3).write.saveAsTable("t_owns_its_data")
    with pytest.raises(ValueError):
        csv.register_csv_table(spark, "t_owns_its_data", "/nowhere", [("a", "b")])
    assert spark.table("t_owns_its_data").count() == 3
    spark.sql("DROP TABLE t_owns_its_data")


def test_large_files_are_read_in_several_tasks(spark):
    folder = _write(spark.range(30_000).selectExpr("id AS order_id", "id AS product_id"),
                    tempfile.mkdtemp(prefix="aislewise-csv-") + "/l")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert csv.read_csv_strings(spark, folder).rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert csv.read_csv_strings(spark, folder).count() == 30_000
