"""Per-event rules run continuously over a feed, with results equal to the batch rule.

Rows may arrive out of order and hours late, so a new row can change the
result of rows seen earlier.  For each micro-batch the job

1. keeps the batch's rows not seen before (by record id) and stores them as
   history;
2. finds, per customer and week of new rows, the time range whose results these
   can change (``[min - lookahead, max + lookback]``), loads the stored history
   around it, and rescores only these ranges with the batch rule's own scoring;
3. stores the rescored rows as a new version and commits the batch.

The result table is the latest version per record id that fires.  Stored
state is the deduplicated history, so a restart recomputes nothing and a
replayed batch is skipped by the commit marker.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.streaming.store import BatchStore


@dataclass
class IncrementalRule:
    """A rule scored per row from the same customer's rows around it.

    ``prepare`` turns raw feed rows into rule input (one row per ``id_col``,
    with ``customer_id`` and ``_t`` in microseconds); ``score`` returns every
    input row with its outputs and a ``fires`` flag.  A row's result depends
    on the customer's rows in ``[t - lookback_us, t + lookahead_us]``; with
    ``lookback_us=None`` it may depend on the whole customer history.
    """

    id_col: str
    prepare: Callable[[DataFrame], DataFrame]
    score: Callable[[DataFrame], DataFrame]
    outputs: list[str]
    lookback_us: int | None
    lookahead_us: int = 0


COMPACT_EVERY = 50


def _latest_version(id_col: str):
    def fold(rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c not in (id_col, "batch_id")]
        latest = rows.groupBy(id_col).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("v"))
        return latest.select(id_col, *[F.col(f"v.{c}").alias(c) for c in cols])
    return fold


WEEK_US = 7 * 86_400 * 1_000_000
HISTORY_LAYOUT = {"history": ["event_week"]}


def process_batch(store: BatchStore, rule: IncrementalRule, batch: DataFrame, batch_id: int,
                  compact_every: int = COMPACT_EVERY) -> None:
    if store.is_committed(batch_id):
        return
    spark = batch.sparkSession
    # batch-sized: kept for this batch only, read by the week list and the dedup
    prepared = rule.prepare(batch).withColumn(
        "event_week", F.floor(F.col("_t") / F.lit(WEEK_US)).cast("int")
    ).persist()
    fresh = prepared
    # the weeks this batch touches: bounded by the batch, and the history is laid out by week
    weeks = sorted(r.event_week for r in fresh.select("event_week").distinct().collect())
    history = store.read("history")
    if history is not None:
        same_weeks = history.filter(F.col("event_week").isin(weeks)).select(rule.id_col)
        fresh = fresh.join(same_weeks, rule.id_col, "left_anti")
    store.write(batch_id, "history", fresh.repartition("event_week"), partition_by=["event_week"])
    # read back with the known schema: a batch of redeliveries only writes no files
    fresh = spark.read.schema(fresh.schema).parquet(f"{store.path('history')}/batch_id={batch_id}")
    if rule.lookback_us is None:
        affected = fresh.select("customer_id").distinct()
        rows = fresh if history is None else history.drop("batch_id").unionByName(fresh)
        context = rows.join(affected, "customer_id", "left_semi")
        rescored = rule.score(context.drop("event_week"))
    else:
        back, ahead = rule.lookback_us, rule.lookahead_us
        span = (back + ahead) // WEEK_US + 1
        needed = sorted({w + k for w in weeks for k in range(-span, span + 1)})
        recent = None if history is None else history.filter(F.col("event_week").isin(needed)).drop("batch_id")
        rows = fresh if recent is None else recent.unionByName(fresh)
        ranges = fresh.groupBy("customer_id", F.col("event_week").alias("_week")).agg(
            (F.min("_t") - F.lit(ahead)).alias("_lo"), (F.max("_t") + F.lit(back)).alias("_hi")
        )
        ranges = ranges.withColumnRenamed("customer_id", "_customer")
        own = F.col("customer_id") == F.col("_customer")
        context = rows.join(ranges, own & F.col("_t").between(
            F.col("_lo") - F.lit(back), F.col("_hi") + F.lit(ahead)), "left_semi").drop("event_week")
        rescored = rule.score(context).join(ranges, own & F.col("_t").between(F.col("_lo"), F.col("_hi")), "left_semi")
    store.write(batch_id, "results", rescored.select(rule.id_col, *rule.outputs, "fires"))
    store.commit(batch_id)
    prepared.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        store.compact({"history": None, "results": _latest_version(rule.id_col)}, batch_id, HISTORY_LAYOUT)


def current_results(store: BatchStore, rule: IncrementalRule) -> DataFrame | None:
    """The latest version of every scored row that fires."""
    results = store.read("results")
    if results is None:
        return None
    latest = results.groupBy(rule.id_col).agg(
        F.max_by(F.struct(*rule.outputs, "fires"), F.col("batch_id")).alias("v")
    )
    return latest.filter(F.col("v.fires")).select(rule.id_col, *[F.col(f"v.{c}").alias(c) for c in rule.outputs])


def start(
    spark: SparkSession,
    rule: IncrementalRule,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = False,
    every: str = "30 seconds",
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the continuous rule; ``available_now`` drains what exists and stops."""
    store = BatchStore(spark, root)
    store.bind(checkpoint)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: process_batch(store, rule, df, bid, compact_every)
    ).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
