"""Shoppers who stopped ordering, and when they came back, kept current while dated orders arrive.

The state is the set of days on which each shopper ordered, at most one entry a day, so files may
arrive in any order, late or twice without changing the result. Each micro-batch writes the
whole list anew from the state, because the newest date in the shop can make anyone lapse; so a
batch that is repeated after a stop reports nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.sources.schemas import EXTRA_TABLES
from aislewise.sources.stage import StageStore

COLUMNS = "user_id long, last_order_date date, lapsed_on date, returned_on date"


def order_days(dates: DataFrame, orders: DataFrame) -> DataFrame:
    """Per shopper, the set of days with an order; undated and unknown orders do not count."""
    return (dates.where("order_date IS NOT NULL").join(orders.select("order_id", "user_id"), "order_id")
            .groupBy("user_id").agg(F.collect_set("order_date").alias("days")))


def lapses(shoppers: DataFrame, after_days: int = 30) -> DataFrame:
    """One row per order day of a shopper that more than ``after_days`` days without an order
    follow, with the day on which the shopper lapsed and the day of the return, if any."""
    latest = shoppers.agg(F.max(F.array_max("days")).alias("latest"))  # one row
    days = shoppers.select("user_id", F.array_sort("days").alias("days"))
    stops = days.select("user_id", F.inline(F.arrays_zip(
        F.col("days").alias("last_order_date"), F.expr("slice(days, 2, size(days))").alias("returned_on"))))
    until = F.coalesce("returned_on", "latest")
    return stops.join(F.broadcast(latest)).where(F.date_diff(until, "last_order_date") > after_days).select(
        "user_id", "last_order_date", F.date_add("last_order_date", after_days + 1).alias("lapsed_on"), "returned_on")


def start(spark: SparkSession, source: str, orders: DataFrame, store: StageStore, table: str = "lapsed_shoppers",
          after_days: int = 30, max_files_per_trigger: int | None = None, interval: str | None = None,
          checkpoint: str | None = None) -> StreamingQuery:
    """Start the stream over the Parquet files of dated orders at ``source``, a path that may hold
    wildcards. Without ``interval`` the query processes the files present and stops; with it, the
    query keeps running and looks for new files that often."""
    reader = spark.readStream.schema(EXTRA_TABLES["order_dates"]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def replace(batch: DataFrame, batch_id: int) -> None:
        shoppers = batch.persist()  # read for the latest day and again for the list
        store.write(lapses(shoppers, after_days), table)
        shoppers.unpersist()

    writer = (order_days(reader.parquet(source), orders).writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint or f"{store.root}/streams/{table}/checkpoint"))
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def run_until_caught_up(spark: SparkSession, source: str, orders: DataFrame, store: StageStore,
                        table: str = "lapsed_shoppers", **options) -> DataFrame:
    """Process every file that has arrived, then return the stored list."""
    start(spark, source, orders, store, table, **options).awaitTermination()
    return store.read(table) if store.exists(table) else spark.createDataFrame([], COLUMNS)
