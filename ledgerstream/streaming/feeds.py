"""Continuous feed jobs built from Spark's own stateful operators.

* The unified event stream deduplicates ``(source, event_id)`` with streaming
  ``dropDuplicates``; the seen keys live in the checkpointed state store, so
  a redelivery in a later batch is still dropped, and the file sink commits
  each batch exactly once.
* Hourly merchant sales aggregate in update mode: every batch emits the full
  current value of the hours it changed, and the result table keeps the
  newest version per hour, so applying a batch twice changes nothing.
* The raw topic stream copies records to a file sink unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.operators.feeds import APPROVED, SALE_TERMINALS, channel_rows
from ledgerstream.session import keep_state_on_disk
from ledgerstream.streaming.store import BatchStore


def unified_stream(card: DataFrame, core: DataFrame, app: DataFrame) -> DataFrame:
    """Map the three feed streams onto one schema and drop redeliveries across batches."""
    return channel_rows(card, core, app).dropDuplicates(["source", "event_id"])


def start_unified(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                  every: str = "10 seconds") -> StreamingQuery:
    keep_state_on_disk(stream.sparkSession)
    writer = stream.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.outputMode("append").start()


def hourly_sales_stream(card: DataFrame) -> DataFrame:
    sales = card.filter(
        (F.col("response_code") == F.lit(APPROVED)) & F.col("terminal_type").isin(SALE_TERMINALS)
        & F.col("merchant_id").isNotNull()
    ).dropDuplicates(["auth_id"])
    return sales.groupBy("merchant_id", F.date_trunc("hour", "event_ts").alias("hour_start")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("sales"), F.count(F.lit(1)).alias("txn_count")
    )


def start_hourly_sales(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                       available_now: bool = False, every: str = "10 seconds") -> StreamingQuery:
    keep_state_on_disk(spark)
    store = BatchStore(spark, root)
    store.bind(checkpoint)

    def upsert(df: DataFrame, batch_id: int) -> None:
        if not store.is_committed(batch_id):
            store.write(batch_id, "hours", df)
            store.commit(batch_id)
            if (batch_id + 1) % COMPACT_EVERY == 0:
                store.compact({"hours": _latest_hours}, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


COMPACT_EVERY = 50


def _latest_hours(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("merchant_id", "hour_start").agg(
        F.max_by(F.struct("sales", "txn_count"), F.col("batch_id")).alias("v")
    )
    return latest.select("merchant_id", "hour_start", F.col("v.sales").alias("sales"),
                         F.col("v.txn_count").alias("txn_count"))


def hourly_sales_table(store: BatchStore) -> DataFrame | None:
    """Newest committed value of every (merchant, hour)."""
    hours = store.read("hours")
    if hours is None:
        return None
    latest = hours.groupBy("merchant_id", "hour_start").agg(
        F.max_by(F.struct("sales", "txn_count"), F.col("batch_id")).alias("v")
    )
    return latest.select("merchant_id", "hour_start", F.col("v.sales").alias("sales"),
                         F.col("v.txn_count").alias("txn_count"))


def start_topic_copy(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                     every: str = "5 seconds") -> StreamingQuery:
    writer = stream.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.outputMode("append").start()
