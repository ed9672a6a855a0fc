"""Scans of the raw tables stored as Parquet, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.schemas import EXTRA_TABLES, RAW_TABLES
from aislewise.sources.stage import StageStore


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str | StageStore, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (no inference pass), from a data folder or
    from a store that raw files were loaded into."""
    if isinstance(data_dir, StageStore):
        return data_dir.read(name)
    return spark.read.schema((RAW_TABLES | EXTRA_TABLES)[name]).parquet(table_path(data_dir, name))


def union_order_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """All lines of both files, as a directory holding both would be read (UNION ALL)."""
    return prior.unionByName(train)


# Retail relations registered by name: view suffix -> raw tables read into it.
RETAIL_VIEWS = {
    "aisles": ["aisles"],
    "departments": ["departments"],
    "products": ["products"],
    "orders": ["shop_orders"],
    "order_products": ["order_products_prior", "order_products_train"],
}


def register_retail_views(spark: SparkSession, data_dir: str, prefix: str = "inventory_") -> dict[str, str]:
    """Register the five retail relations as session views named ``prefix`` + name, read
    with their declared schemas; ``order_products`` holds both line files, as a directory
    holding both would be read. Returns name -> view name."""
    names = {}
    for name, tables in RETAIL_VIEWS.items():
        frames = [read_raw(spark, data_dir, t) for t in tables]
        df = frames[0] if len(frames) == 1 else union_order_lines(*frames)
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names[name] = view
    return names
