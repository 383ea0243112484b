"""The continuous payment job: log stream to 15-second merchant totals.

Spark's own watermark is global and drops late rows; this job needs one
watermark per log partition and must keep late rows.  So the streaming query
is stateless and the totals live in the store.  For every micro-batch it
writes, under one commit marker:

* ``deltas``: counts and sums of every window the batch touched, open or
  closed, with how many of its events were late;
* ``watermarks``: each partition's highest valid event time in the batch;
* ``offsets``: each partition's next offset to read;
* ``late_events``: the raw payload of every late event;
* ``rejects``: records that failed validation (they still advance offsets).

The aggregate table is then a view: stored rows plus the summed committed
deltas of every window its own partition's watermark has passed.  Open
windows stay pending in the deltas, so a restart loses nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.functions.timeutil import seconds
from ledgerstream.operators import dashboard
from ledgerstream.operators.aggregates import agg_upsert
from ledgerstream.operators.payments import PAYMENT_TOPIC, keep_rejected, keep_valid, parsed_records
from ledgerstream.operators.stored_aggregates import publish_panels, published_panels
from ledgerstream.operators.windows import LATENESS_SECONDS, WINDOW_SECONDS, assign_window
from ledgerstream.sources.topics import topic_resume
from ledgerstream.streaming.store import BatchStore


# How the tables the job re-reads are folded by compaction.
FOLDS = {
    "deltas": lambda rows: rows.groupBy("window_start", "window_end", "partition_id", "merchant_id").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum("late_events").alias("late_events"),
    ),
    "watermarks": lambda rows: rows.groupBy("partition_id").agg(F.max("max_event_time").alias("max_event_time")),
    "offsets": lambda rows: rows.groupBy("topic", "partition_id").agg(F.max("offset").alias("offset")),
}
COMPACT_EVERY = 50


def process_batch(
    store: BatchStore, batch: DataFrame, batch_id: int, offsets: DataFrame | None,
    topic: str = PAYMENT_TOPIC, size: int = WINDOW_SECONDS, lateness: int = LATENESS_SECONDS,
    compact_every: int = COMPACT_EVERY,
) -> None:
    if store.is_committed(batch_id):
        return
    records = topic_resume(batch, offsets, topic) if offsets is not None else batch.filter(F.col("topic") == topic)
    parsed = parsed_records(records, topic).persist()
    prior = store.read("watermarks")
    valid = assign_window(
        keep_valid(parsed, ["partition_id", "offset", "value", "merchant_id", "amount", "event_time"]), size
    )
    if prior is not None:
        # one row per log partition
        marks = F.broadcast(prior.groupBy("partition_id").agg(F.max("max_event_time").alias("_prev_max")))
        valid = valid.join(marks, "partition_id", "left")
    else:
        valid = valid.withColumn("_prev_max", F.lit(None).cast("timestamp"))
    valid = valid.withColumn(
        "is_late_event",
        F.coalesce(F.col("window_end") <= F.col("_prev_max") - seconds(lateness), F.lit(False)),
    )
    store.write(batch_id, "deltas", valid.groupBy("window_start", "window_end", "partition_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if("is_late_event").alias("late_events"),
    ))
    store.write(batch_id, "watermarks", valid.groupBy("partition_id").agg(F.max("event_time").alias("max_event_time")))
    store.write(batch_id, "offsets", parsed.groupBy("topic", "partition_id").agg((F.max("offset") + 1).alias("offset")))
    store.write(batch_id, "late_events", valid.filter("is_late_event").select(
        "partition_id", "offset", "event_time", F.col("value").cast("string").alias("payload"),
        F.current_timestamp().alias("inserted_at"),
    ))
    store.write(batch_id, "rejects", keep_rejected(parsed))
    store.commit(batch_id)
    parsed.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        store.compact(FOLDS, batch_id)


def published_deltas(store: BatchStore, lateness: int = LATENESS_SECONDS) -> DataFrame | None:
    """Summed committed deltas of windows closed by their own partition's watermark."""
    deltas, marks = store.read("deltas"), store.read("watermarks")
    if deltas is None or marks is None:
        return None
    final = F.broadcast(
        marks.groupBy("partition_id").agg((F.max("max_event_time") - seconds(lateness)).alias("_wm"))
    )
    totals = deltas.groupBy("window_start", "window_end", "partition_id", "merchant_id").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").alias("total_amount"),
        F.sum("late_events").alias("late_events"),
    )
    return totals.join(final, "partition_id").filter(F.col("window_end") <= F.col("_wm")).select(
        "window_start", "window_end", "partition_id", "merchant_id", "txn_count", "total_amount",
        F.when(F.col("late_events") > 0, F.lit("Y")).alias("is_late"),
    )


def aggregate_table(store: BatchStore, stored: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """The current aggregate table: stored rows plus published committed deltas."""
    published = published_deltas(store, lateness)
    if published is None:
        return stored.select(*stored.columns)
    return agg_upsert(stored, published)


def offsets_table(store: BatchStore, stored: DataFrame, as_of=None) -> DataFrame:
    """Stored next offsets overwritten by the committed ones (``updated_at`` = ``as_of``, or now)."""
    fresh = store.read("offsets")
    if fresh is None:
        return stored
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    latest = fresh.groupBy("topic", "partition_id").agg(F.max("offset").alias("new_offset"))
    return stored.join(latest, ["topic", "partition_id"], "full").select(
        "topic", "partition_id", F.coalesce("new_offset", "offset").alias("offset"),
        F.when(F.col("new_offset").isNotNull(), stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def refresh_dashboard(store: BatchStore, stored: DataFrame, as_of: dt.datetime | None) -> None:
    """Publish a new version of the KPI, late-badge, hourly-trend and top-10 tables; readers switch to it as a whole."""
    now = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    current = aggregate_table(store, stored).persist()
    results = {
        "kpis": dashboard.kpis_today(current, now),
        "late_badge": dashboard.late_corrections_today(current, now),
        "hourly_trend": dashboard.gmv_hourly_trend(current, now),
        "top_merchants": dashboard.top_merchants_today(current, now),
    }
    publish_panels(results, f"{store.root}/dashboard")
    current.unpersist()


def dashboard_table(store: BatchStore, name: str) -> DataFrame:
    """One dashboard table (kpis, late_badge, hourly_trend or top_merchants) as published last."""
    return published_panels(store.spark, f"{store.root}/dashboard", [name])[name]


def start(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    offsets: DataFrame | None = None,
    stored: DataFrame | None = None,
    refresh_as_of: dt.datetime | None = None,
    dashboard_tables: bool = False,
    available_now: bool = False,
    every: str = "15 seconds",
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the continuous aggregation; with ``dashboard_tables`` the dashboard
    tables are published anew after every commit (``every`` sets the cadence)."""
    store = BatchStore(spark, root)
    store.bind(checkpoint)

    def run(df: DataFrame, batch_id: int) -> None:
        process_batch(store, df, batch_id, offsets, compact_every=compact_every)
        if dashboard_tables and stored is not None:
            refresh_dashboard(store, stored, refresh_as_of)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
