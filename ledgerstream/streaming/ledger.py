"""Keep a copy of the ledger table current from its change stream.

The snapshot is loaded once, before any change is applied.  Each micro-batch
routes the records of the captured table, decodes them, keeps the newest
event per id within the batch (deletes included), and stores that under one
commit.  The table is the newest event per id over the snapshot and all
committed batches, minus deletes; because deletes stay in the store with
their ``scn``, a redelivered older insert can never revive a deleted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.operators import cdc
from ledgerstream.streaming.store import BatchStore

EVENT_COLUMNS = ["id", "op", "scn", "partition", "offset", "after"]
COMPACT_EVERY = 50


def _newest_per_id(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("id").agg(
        F.max_by(F.struct(*EVENT_COLUMNS), F.struct("scn", "partition", "offset")).alias("e")
    )
    return newest.select(*[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS])


def load_snapshot(store: BatchStore, snapshot_events: DataFrame) -> None:
    """Write the snapshot events once; later runs keep the first load."""
    path = store.path("snapshot")
    if not store.exists(path):
        snapshot_events.select(
            "id", "op", "scn", F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"), "after"
        ).write.mode("overwrite").parquet(path)


def process_batch(store: BatchStore, batch: DataFrame, batch_id: int, tables: list[str], topic: str,
                  compact_every: int = COMPACT_EVERY) -> None:
    if store.is_committed(batch_id):
        return
    env = cdc.cdc_route(batch, tables, topic.rsplit(".", 2)[0])
    kept = batch.join(env.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_semi")
    changes = cdc.cdc_decode(kept, topic=None).filter(F.col("id").isNotNull())
    store.write(batch_id, "changes", _newest_per_id(changes))
    store.commit(batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        store.compact({"changes": _newest_per_id}, batch_id)


def current_table(store: BatchStore) -> DataFrame:
    """The ledger table after the snapshot and every committed batch."""
    events = store.spark.read.parquet(store.path("snapshot"))
    changes = store.read("changes")
    if changes is not None:
        events = events.unionByName(changes.select(*EVENT_COLUMNS))
    latest = events.groupBy("id").agg(
        F.max_by(F.struct("op", "after"), F.struct("scn", "partition", "offset")).alias("last")
    )
    return latest.filter(F.col("last.op") != F.lit("d")).select(
        "id", *[F.col(f"last.after.{c}").alias(c) for c in cdc.LEDGER_COLUMNS[1:]]
    )


def start(
    spark: SparkSession, stream: DataFrame, snapshot_events: DataFrame, root: str, checkpoint: str,
    tables: list[str] | None = None, topic: str = cdc.LEDGER_TOPIC, available_now: bool = False,
    every: str = "10 seconds",
) -> StreamingQuery:
    store = BatchStore(spark, root)
    store.bind(checkpoint)
    load_snapshot(store, snapshot_events)
    tables = tables or ["BANK.TRANSACTIONS"]
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: process_batch(store, df, bid, tables, topic)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
