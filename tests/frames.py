"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ["aisles", "departments", "products", "shop_orders", "order_products_prior",
          "order_products_train", "churn_customers", "churn_new_customers", "order_dates"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of(records, digits: int = 6) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, digits: int = 6) -> list:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6) -> list:
    return rows_of(con.execute(sql).fetchall(), digits)


def assert_same_rows(spark_df, con, sql: str, digits: int = 6) -> None:
    cols = spark_df.columns
    got = spark_rows(spark_df, digits)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert [n.lower() for n in names] == [c.lower() for c in cols], (names, cols)
    want = rows_of(rel.fetchall(), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
