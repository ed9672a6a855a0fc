import tempfile

from aislewise.__main__ import _job_names, main


def test_cli_writes_a_job_result(spark, sf0001):
    assert "inventory_gap" in _job_names() and "store_for" not in _job_names()
    out = tempfile.mkdtemp(prefix="aislewise-cli-") + "/weekday"
    assert main(["weekday_sales", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0
