"""15-second event-time windows with per-partition watermarks and late data.

Semantics, for log partition ``p`` and poll batch ``b`` (a record's offset div
the poll size, 500 by default):

* windows are half-open, ``size`` seconds long and aligned to epoch 0;
* ``W(p, b)`` is the largest valid event time of ``p`` over batches ``0..b``
  minus the allowed lateness, and ``W(p)`` uses all batches;
* a window is published once ``window_end <= W(p)`` for its own partition, so
  an idle partition keeps its last windows open;
* a record of batch ``b`` is late when ``window_end <= W(p, b - 1)``.  Late
  records are never dropped: they reopen and correct their window.

Counts and sums do not depend on batch boundaries, so the totals are a plain
group-by; only lateness needs the watermark of the previous batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions.scan import running_max
from ledgerstream.operators.payments import PAYMENT_TOPIC, keep_valid, parsed_records

WINDOW_SECONDS = 15
LATENESS_SECONDS = 30
POLL_SIZE = 500

WINDOW_KEY = ["window_start", "partition_id", "merchant_id"]


def assign_window(txns: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for epoch-aligned tumbling windows."""
    seconds = F.unix_seconds(F.col("event_time"))
    start = seconds - F.pmod(seconds, F.lit(size))
    return txns.withColumn("window_start", F.timestamp_seconds(start)).withColumn(
        "window_end", F.timestamp_seconds(start + F.lit(size))
    )


def merchant_window_agg(txns: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Count and sum per window, log partition and merchant, open windows included."""
    return (
        assign_window(txns, size)
        .groupBy("window_start", "window_end", "partition_id", "merchant_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
        .select(
            "window_start", "window_end", "partition_id", "merchant_id", "txn_count",
            F.col("total_amount").cast("decimal(28,2)").alias("total_amount"),
        )
    )


def poll_batches(records: DataFrame, poll_size: int = POLL_SIZE) -> DataFrame:
    """Add ``batch_no``: the poll that delivered each record (offset div poll size)."""
    return records.withColumn("batch_no", F.expr(f"`offset` div {int(poll_size)}"))


def batch_watermarks(
    records: DataFrame, lateness: int = LATENESS_SECONDS, poll_size: int = POLL_SIZE
) -> DataFrame:
    """One row per (partition_id, batch_no) holding any record, valid or not.

    ``records`` has ``partition_id, offset`` and ``event_time`` (NULL for
    invalid records).  Adds the running ``max_event_time`` and ``watermark``
    after the batch, and ``prev_watermark`` after the batch before it.
    """
    per_batch = (
        poll_batches(records, poll_size)
        .groupBy("partition_id", "batch_no")
        .agg(F.max("event_time").alias("batch_max"))
    )
    scanned = running_max(
        per_batch, ["partition_id"], "batch_no", "batch_max",
        inclusive_as="max_event_time", exclusive_as="prev_max_event_time",
    )
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness))
    return scanned.select(
        "partition_id", "batch_no", "max_event_time",
        (F.col("max_event_time") - shift).alias("watermark"),
        (F.col("prev_max_event_time") - shift).alias("prev_watermark"),
    )


def partition_watermark(
    log: DataFrame, lateness: int = LATENESS_SECONDS, poll_size: int = POLL_SIZE,
    topic: str | None = PAYMENT_TOPIC,
) -> DataFrame:
    """Per-partition watermark after each poll batch; never decreases within a partition."""
    records = parsed_records(log, topic).select(
        "partition_id", "offset", F.when(F.col("reject_reason").isNull(), F.col("event_time")).alias("event_time")
    )
    return batch_watermarks(records, lateness, poll_size).select(
        F.col("partition_id").cast("int"), F.col("batch_no").cast("bigint"), "max_event_time", "watermark"
    )


def final_watermarks(txns: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """``W(p)``: one row per log partition with a valid record.

    The result has one row per log partition, a number fixed by the topic's
    configuration rather than by data volume, so it is safe to broadcast.
    """
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness))
    return txns.groupBy("partition_id").agg((F.max("event_time") - shift).alias("final_watermark"))


def closed_windows(
    txns: DataFrame, size: int = WINDOW_SECONDS, lateness: int = LATENESS_SECONDS
) -> DataFrame:
    """Window totals whose own partition's final watermark has passed their end."""
    marks = F.broadcast(final_watermarks(txns, lateness))
    return (
        merchant_window_agg(txns, size)
        .join(marks, "partition_id")
        .filter(F.col("window_end") <= F.col("final_watermark"))
        .select("window_start", "window_end", "partition_id", "merchant_id", "txn_count", "total_amount")
    )


def _staged_valid(log: DataFrame | None, size: int, poll_size: int, topic: str | None,
                  parsed: DataFrame | None = None) -> DataFrame:
    """Valid transactions with window and batch, hash-partitioned by (partition_id, batch_no).

    Every key holds at most ``poll_size`` records, so the partitioning cannot
    skew.  The per-batch maxima, the final watermarks and the lateness join all
    consume this one exchange.  ``parsed`` (the output of ``parsed_records``)
    may be passed instead of the log when several outputs share one parse.
    """
    if parsed is None:
        parsed = parsed_records(log, topic)
    valid = keep_valid(parsed, ["partition_id", "offset", "value", "merchant_id", "amount", "event_time"])
    return assign_window(poll_batches(valid, poll_size), size).repartition("partition_id", "batch_no")


def _lateness(staged: DataFrame, lateness: int) -> tuple[DataFrame, DataFrame]:
    """(records with ``is_late_event``, final watermark per partition) from staged records."""
    per_batch = staged.groupBy("partition_id", "batch_no").agg(F.max("event_time").alias("batch_max"))
    scanned = running_max(per_batch, ["partition_id"], "batch_no", "batch_max",
                          inclusive_as="max_event_time", exclusive_as="prev_max_event_time")
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness))
    prev = scanned.select("partition_id", "batch_no", (F.col("prev_max_event_time") - shift).alias("prev_watermark"))
    flagged = staged.join(prev, ["partition_id", "batch_no"], "left").withColumn(
        "is_late_event", F.coalesce(F.col("window_end") <= F.col("prev_watermark"), F.lit(False))
    )
    final = per_batch.groupBy("partition_id").agg((F.max("batch_max") - shift).alias("final_watermark"))
    return flagged, final


def flag_late_records(
    log: DataFrame | None, size: int = WINDOW_SECONDS, lateness: int = LATENESS_SECONDS,
    poll_size: int = POLL_SIZE, topic: str | None = PAYMENT_TOPIC, parsed: DataFrame | None = None,
) -> DataFrame:
    """Valid transactions with their window and ``is_late_event``.

    A record is late when its window ended at or before the watermark of the
    batch before its own; the join on ``(partition_id, batch_no)`` meets the
    records already partitioned on that key.
    """
    flagged, _ = _lateness(_staged_valid(log, size, poll_size, topic, parsed), lateness)
    return flagged


def late_flag(
    log: DataFrame | None, size: int = WINDOW_SECONDS, lateness: int = LATENESS_SECONDS,
    poll_size: int = POLL_SIZE, topic: str | None = PAYMENT_TOPIC, parsed: DataFrame | None = None,
) -> DataFrame:
    """Published windows with ``is_late`` ('Y' or NULL) and ``late_events``.

    Totals include the late events, which correct their window instead of
    being dropped.  The final watermarks have one row per log partition, a
    number fixed by the topic's configuration, so they are broadcast.
    """
    flagged, final = _lateness(_staged_valid(log, size, poll_size, topic, parsed), lateness)
    totals = flagged.groupBy("window_start", "window_end", "partition_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(F.col("is_late_event")).alias("late_events"),
    )
    return (
        totals.join(F.broadcast(final), "partition_id")
        .filter(F.col("window_end") <= F.col("final_watermark"))
        .select(
            "window_start", "window_end", F.col("partition_id").cast("int"), "merchant_id", "txn_count",
            "total_amount",
            F.when(F.col("late_events") > 0, F.lit("Y")).alias("is_late"),
            "late_events",
        )
    )


def late_event_audit(
    log: DataFrame | None, size: int = WINDOW_SECONDS, lateness: int = LATENESS_SECONDS,
    poll_size: int = POLL_SIZE, topic: str | None = PAYMENT_TOPIC, parsed: DataFrame | None = None,
) -> DataFrame:
    """One audit row per late valid record, with its raw payload as text."""
    return (
        flag_late_records(log, size, lateness, poll_size, topic, parsed)
        .filter(F.col("is_late_event"))
        .select(
            F.col("partition_id").cast("int"), "offset", "event_time",
            F.col("value").cast("string").alias("payload"),
            F.current_timestamp().alias("inserted_at"),
        )
    )
