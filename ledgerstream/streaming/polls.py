"""Work off a log in polls of a fixed number of records per partition, saving how far each partition has come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.operators.payments import PAYMENT_TOPIC
from ledgerstream.sources.topics import topic_resume
from ledgerstream.streaming.store import BatchStore

POLL_SIZE = 500
POSITION_COLUMNS = ["topic", "partition_id", "offset", "taken"]


def numbered(records: DataFrame, chunk: int = 8192) -> DataFrame:
    """``partition_id, offset`` and each record's ``position``, from 0 in offset order, gaps or not.

    Ranges of ``chunk`` offsets are numbered apart and start where the counts of the earlier ranges end, so a
    partition that holds most of the log is not one task.
    """
    rows = records.select(F.col("partition").cast("int").alias("partition_id"), "offset").withColumn(
        "_chunk", F.floor(F.col("offset") / chunk))
    earlier = Window.partitionBy("partition_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("partition_id", "_chunk").agg(F.count("*").alias("_rows")).select(
        "partition_id", "_chunk", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("partition_id", "_chunk").orderBy("offset"))
    return rows.withColumn("_inside", inside).join(starts, ["partition_id", "_chunk"]).select(
        "partition_id", "offset", (F.col("_start") + F.col("_inside") - 1).alias("position"))


def positions(store: BatchStore, offsets: DataFrame, topic: str = PAYMENT_TOPIC) -> DataFrame:
    """Each partition's next offset and the number of records ``taken`` so far: those of the last batch, or else as stored."""
    done = store.committed()
    last = None if done is None else done.agg(F.max("batch_id")).first()[0]
    if last is not None:
        return store.spark.read.parquet(f"{store.path('positions')}/batch_id={last}")
    return offsets.where(F.col("topic") == topic).groupBy("topic", "partition_id").agg(
        F.max("offset").alias("offset")).withColumn("taken", F.lit(0).cast("long"))


def process_batch(store: BatchStore, batch: DataFrame, batch_id: int, offsets: DataFrame, topic: str = PAYMENT_TOPIC,
                  poll_size: int = POLL_SIZE) -> None:
    """Divide the records that arrived into polls and save them with the next offsets under one commit.

    A poll that the end of the log left short goes on with the records that arrive next.
    """
    if store.is_committed(batch_id):
        return
    before = positions(store, offsets, topic)
    taken = before.select("partition_id", F.col("taken").alias("_before"))
    polls = numbered(topic_resume(batch, before, topic)).join(F.broadcast(taken), "partition_id", "left").withColumn(  # a row per partition
        "poll", F.floor((F.coalesce("_before", F.lit(0)) + F.col("position")) / poll_size)).groupBy("partition_id", "poll").agg(
        F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    store.write(batch_id, "polls", polls)
    written = store.spark.read.parquet(f"{store.path('polls')}/batch_id={batch_id}")
    fresh = written.groupBy("partition_id").agg((F.max("last_offset") + 1).alias("_next"), F.sum("records").alias("_more"))
    store.write(batch_id, "positions", before.join(fresh, "partition_id", "full").select(
        F.lit(topic).alias("topic"), "partition_id", F.coalesce("_next", "offset").alias("offset"),
        (F.coalesce("taken", F.lit(0)) + F.coalesce("_more", F.lit(0))).alias("taken")))
    store.commit(batch_id)


def start(log: DataFrame, root: str, offsets: DataFrame, topic: str = PAYMENT_TOPIC, poll_size: int = POLL_SIZE,
          available_now: bool = False, every: str = "15 seconds") -> StreamingQuery:
    """Poll the streamed ``log`` from the stored ``offsets`` on; a restart with the same ``root`` goes on where it stopped."""
    store = BatchStore(log.sparkSession, f"{root}/store")
    store.bind(f"{root}/checkpoint")
    writer = log.writeStream.foreachBatch(lambda batch, batch_id: process_batch(store, batch, batch_id, offsets, topic, poll_size))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.option("checkpointLocation", f"{root}/checkpoint").start()


def finished_polls(spark: SparkSession, root: str) -> DataFrame:
    """One row per partition and poll, with the offsets taken and the next one."""
    parts = BatchStore(spark, f"{root}/store").read("polls", "partition_id int, poll long, records long, first_offset long, last_offset long")
    return parts.groupBy("partition_id", "poll").agg(
        F.sum("records").alias("records"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).withColumn(
        "next_offset", F.col("last_offset") + 1)
