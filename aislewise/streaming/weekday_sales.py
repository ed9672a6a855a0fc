"""Weekday sales kept current while order-line files keep arriving.

The line files are a file-stream source; orders and the product dimensions are static. Each
micro-batch joins its new lines to their orders' weekday (a stream-static join) and folds
them into a running (weekday, product) total held in the state store. The running totals
are then joined to the product dimensions and committed as a new version of the stored
table.

Restarts: the checkpoint records which files each batch read and the state after it, so a
restarted query resumes after the last committed batch and never counts a line twice or
drops one. Rows may arrive in any order and late: a sum does not depend on order, so no
watermark is needed. Repeated rows count each time, as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.plans.inventory import SALES, WEEKDAY_SALES_COLUMNS
from aislewise.sources.schemas import ORDER_LINES
from aislewise.sources.stage import StageStore


def running_totals(lines: DataFrame, orders: DataFrame, measure: str = "add_to_cart_order") -> DataFrame:
    """Streaming (weekday, product) totals of ``measure`` over the lines seen so far."""
    return (
        lines.select("order_id", "product_id", measure)
        .join(orders.select("order_id", "order_dow"), "order_id", "inner")
        .groupBy("product_id", "order_dow")
        .agg(F.sum(measure).alias("_total"))
    )


def start(spark: SparkSession, source_dir: str, orders: DataFrame, dims: DataFrame,
          store: StageStore, table: str = "weekday_sales_stream",
          file_glob: str = "order_products_*.parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True, checkpoint: str | None = None,
          interval: str = "30 seconds") -> StreamingQuery:
    """Start the stream over the Parquet line files, or folders of such files, in
    ``source_dir`` whose name matches ``file_glob``.

    With ``available_now`` the query processes every file present and stops; otherwise it
    keeps running and looks for new files every ``interval``.
    """
    # A file counts however old its date is: by default Spark skips files dated a week before
    # the newest one. The pattern is part of the path, so it also matches tables that are folders.
    reader = spark.readStream.schema(ORDER_LINES).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")
    dim_cols = dims.select("product_id", "aisle_id", "aisle", "department")

    def commit(batch: DataFrame, batch_id: int) -> None:
        current = batch.join(dim_cols, "product_id", "inner").select(
            F.col("_total").cast("double").alias(SALES), "department", "product_id", "aisle",
            "aisle_id", "order_dow")
        store.write(current.select(*WEEKDAY_SALES_COLUMNS), table)

    writer = (
        running_totals(lines, orders).writeStream
        .outputMode("complete")
        .option("checkpointLocation", checkpoint or f"{store.root}/streams/{table}/checkpoint")
        .foreachBatch(commit)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_until_caught_up(spark: SparkSession, source_dir: str, orders: DataFrame, dims: DataFrame,
                        store: StageStore, table: str = "weekday_sales_stream", **options) -> DataFrame:
    """Process every file that has arrived, then return the stored totals."""
    query = start(spark, source_dir, orders, dims, store, table, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not store.exists(table):
        return _empty(spark)
    return store.read(table)


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], f"{SALES} double, department string, product_id bigint, aisle string, "
            "aisle_id bigint, order_dow int")
