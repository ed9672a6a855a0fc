"""Raw comma files loaded into typed tables."""

import pathlib

import pytest

from aislewise import jobs
from aislewise.sources.load import load_tables
from aislewise.sources.schemas import RAW_TABLES
from aislewise.sources.tables import read_raw
from tests.frames import spark_rows


def test_missing_and_unparsed_values_are_told_apart(spark, store, tmp_path):
    pathlib.Path(tmp_path, "products.csv").write_text(
        'product_id,product_name,aisle_id,department_id\n1," two\nlines, ""quoted""",3,4\n2,,x,\n3,"","",5\n4,NA,6.5kg,7\n')
    report = {r.column_name: (r.n_rows, r.n_missing, r.n_unparsed)
              for r in load_tables(spark, {"products": str(tmp_path)}, store).collect()}
    assert report == {"product_id": (4, 0, 0), "product_name": (4, 1, 0), "aisle_id": (4, 0, 3),
                      "department_id": (4, 1, 0)}
    assert sorted(map(tuple, store.read("products").collect())) == [
        (1, ' two\nlines, "quoted"', 3, 4), (2, None, None, None), (3, "", None, 5), (4, "NA", None, 7)]


@pytest.mark.parametrize("source", ["sf0001", "odd"])
def test_jobs_give_the_same_rows_from_loaded_tables(spark, store, tmp_path, request, source):
    data_dir, folders = request.getfixturevalue(source), {}
    for name in RAW_TABLES:
        folders[name] = f"{tmp_path}/{name}"
        read_raw(spark, data_dir, name).write.options(header=True, quote='"', escape='"', emptyValue='""',
                                                      nullValue="",
                                                      ignoreLeadingWhiteSpace=False,
                                                      ignoreTrailingWhiteSpace=False).csv(folders[name])
    report = load_tables(spark, folders, store)
    assert report.agg({"n_unparsed": "sum"}).first()[0] == 0 and report.count() == sum(
        len(s) for s in RAW_TABLES.values())
    for name in RAW_TABLES:
        assert spark_rows(store.read(name)) == spark_rows(read_raw(spark, data_dir, name))
    assert spark_rows(jobs.inventory_gap(spark, store)) == spark_rows(jobs.inventory_table(spark, data_dir))
