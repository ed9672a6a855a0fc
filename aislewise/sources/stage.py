"""Stage tables and models: named tables of Spark's catalogue over immutable snapshot folders.

Jobs hand results to each other through named tables. Each write lands in a folder of its own,
and only when the data is complete is the table's location set to that folder. So an overwrite
deletes nothing, a job stopped before the end leaves the earlier version in place, and running
readers keep theirs. Old snapshot folders are left to the retention job that owns the storage.

Names live as long as the catalogue. Without a metastore that is one application; a later one
finds a name again by its newest complete snapshot.

The root folder is the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read
from the session; only a local session without one gets a private folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_appending = threading.Lock()  # Spark's file writer takes one append to a table at a time


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stage data.

    Reads ``spark.checkpoint.dir`` from the session, or else the folder given to
    ``setCheckpointDir``, so every session with the same setting finds the same tables. Only
    a local-mode session without either gets a private folder, which also becomes its
    checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aislewise-"))
    # Spark adds a random subfolder for the session to the folder it was given.
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back."""
    shared_folder(df.sparkSession)  # gives a local session without such a folder one
    return df.checkpoint()


@dataclass
class StageStore:
    """Named tables and models under ``root``, in a catalogue database of their own.

    ``data_format`` is the file format of table data (Parquet by default; any format Spark
    writes as a folder, such as ORC or Avro, works the same way).
    """

    spark: SparkSession
    root: str
    data_format: str = "parquet"

    def __post_init__(self) -> None:
        self.database = f"aislewise_{hashlib.sha1(self.root.encode()).hexdigest()[:10]}"
        # a folder beside the data, as dropping a database deletes its folder
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quoted(self.root + '/_names')}")

    @classmethod
    def for_session(cls, spark: SparkSession, namespace: str = "aislewise",
                    data_format: str = "parquet") -> StageStore:
        return cls(spark, f"{shared_folder(spark)}/{namespace}", data_format)

    def table_name(self, name: str) -> str:
        """The name under which SQL finds table ``name``."""
        return f"{self.database}.{name}"

    def _new_folder(self, name: str) -> str:
        # sortable by time; the random tail separates writers
        return f"{self.root}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def _newest_snapshot(self, name: str) -> str | None:
        """The newest folder of ``name`` that Spark marked as complete."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/*/_SUCCESS")
        marks = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return max((m.getPath().getParent().toString() for m in marks), default=None)

    def _point(self, name: str, folder: str, schema: T.StructType) -> DataFrame:
        """Make ``folder`` the location of table ``name``; a table with other columns is replaced."""
        table, catalog = self.table_name(name), self.spark.catalog
        if catalog.tableExists(table) and self.spark.table(table).schema.simpleString() == schema.simpleString():
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_quoted(folder)}")
            catalog.refreshTable(table)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            catalog.createTable(table, folder, self.data_format, schema)
        return self.spark.table(table)

    def exists(self, name: str) -> bool:
        if self.spark.catalog.tableExists(self.table_name(name)):
            return True
        folder = self._newest_snapshot(name)
        if folder:
            self._point(name, folder, self.spark.read.format(self.data_format).load(folder).schema)
        return folder is not None

    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as table ``name``; ``mode`` is ``overwrite`` or ``append``.

        Returns the stored table, so later steps start from the written files rather than
        recomputing ``df``.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
        if mode == "append" and self.exists(name):
            table = self.table_name(name)
            with _appending:
                df.select(self.spark.table(table).columns).write.insertInto(table)
            return self.spark.table(table)
        folder, last = self._new_folder(name), partition_by or []
        df.write.format(self.data_format).partitionBy(*last).save(folder)
        return self._point(name, folder, df.select(*[c for c in df.columns if c not in last], *last).schema)

    def view(self, name: str, table: str, columns: list[str], where: str) -> None:
        """Make part of a stored table readable as ``name``; nothing is copied."""
        listed = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(name)} AS "
                       f"SELECT {listed} FROM {self.table_name(table)} WHERE {where}")

    def create_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """Replace ``name`` by an empty table with ``schema``."""
        return self.write(self.spark.createDataFrame([], schema), name)

    def read(self, name: str) -> DataFrame:
        """Read the current version of table ``name``."""
        if not self.exists(name):
            raise FileNotFoundError(f"stage table {name!r} has never been written under {self.root}")
        return self.spark.table(self.table_name(name))

    def preview(self, name: str, n: int = 1000) -> DataFrame:
        """A bounded look at a stored table: at most ``n`` of its rows."""
        return self.read(name).limit(n)

    def save_model(self, model, name: str) -> str:
        """Store a fitted ML model (anything with ``write()``) and make it the current ``name``."""
        folder = self._new_folder(f"models/{name}")
        model.write().save(folder)
        self.write(self.spark.createDataFrame([(folder,)], "path string"), f"model_{name}")
        return folder

    def has_model(self, name: str) -> bool:
        return self.exists(f"model_{name}")

    def model_path(self, name: str) -> str:
        return self.read(f"model_{name}").first()["path"]

    def load_model(self, loader, name: str):
        """Load the current version of model ``name`` with ``loader`` (e.g. ``PipelineModel``)."""
        return loader.load(self.model_path(name))


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
