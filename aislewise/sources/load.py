"""Load raw comma files into typed, stored tables.

Every field is read as text, so one bad value never loses its row, and is then cast to the
type its table declares. The report says, per column, how many values were missing and how
many did not parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.operators.cleaning import cast_columns
from aislewise.sources.csv import FREE_TEXT_TABLES, read_csv_strings
from aislewise.sources.schemas import RAW_TABLES
from aislewise.sources.stage import StageStore


def parse_report(name: str, text: DataFrame, schema: T.StructType) -> DataFrame:
    """Per column of ``text``: data rows, missing values (NULL) and values that do not parse."""
    typed = text.select(*[F.col(f.name) for f in schema],
                        *[F.col(f.name).try_cast(f.dataType).alias(f"typed_{f.name}") for f in schema])
    counts = typed.agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.struct(F.count_if(F.col(f.name).isNull()).alias("missing"),
                 F.count_if(F.col(f.name).isNotNull() & F.col(f"typed_{f.name}").isNull()).alias("unparsed"))
                 .alias(f.name) for f in schema])
    columns = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n"))
                                  for f in schema]))
    return counts.select("n_rows", columns.alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "n_rows", F.col("c.n.missing").alias("n_missing"),
        F.col("c.n.unparsed").alias("n_unparsed"))


def load_tables(spark: SparkSession, folders: dict[str, str], store: StageStore,
                schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Store each folder of comma files as the typed table of its name, replacing an earlier
    one, and return the report over all tables, stored as ``load_report``.

    An unquoted empty field is NULL, a quoted one empty text. Jobs read the loaded tables when
    given ``store`` in place of a data folder.
    """
    schemas, reports = schemas or RAW_TABLES, []
    for name, folder in folders.items():
        text = read_csv_strings(spark, folder, multi_line=name in FREE_TEXT_TABLES, keep_empty=True)
        store.write(cast_columns(text, schemas[name]), name)
        reports.append(parse_report(name, text, schemas[name]))
    return store.write(reduce(DataFrame.unionByName, reports), "load_report")
