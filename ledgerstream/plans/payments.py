"""Payment-log jobs: decoding, windows, the stored aggregates and the dashboard."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators import aggregates, dashboard, payments, reconciliation, stored_aggregates, warehouse, windows
from ledgerstream.session import checkpointed, new_run_dir, use_utc
from ledgerstream.sources.tables import read_table
from ledgerstream.sources.topics import offset_upsert
from ledgerstream.streaming.store import BatchStore

# The dashboard's clock and drill-down merchant for the standard runs.
DASHBOARD_AS_OF = dt.datetime(2026, 3, 4, 12, 30, 0)
STORED_AS_OF = dt.datetime(2026, 2, 25, 12, 30, 0)
DRILL_DOWN_MERCHANT = "M00000000"


def _log(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "txn_log")


def decoded_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Typed transactions from every valid payment-log record."""
    return payments.txn_decode(_log(spark, base))


def record_validity(spark: SparkSession, base: str) -> DataFrame:
    """Every payment-log record with its reject reason (NULL when valid)."""
    return payments.valid_records(_log(spark, base))


def encoded_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Decoded transactions serialized back to UTF-8 JSON message values."""
    return payments.txn_encode(payments.txn_decode(_log(spark, base)))


def window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Counts and sums per 15-second window, log partition and merchant, open windows included."""
    return windows.merchant_window_agg(decoded_transactions(spark, base))


def watermarks_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Each log partition's watermark after every poll batch of 500 records."""
    return windows.partition_watermark(_log(spark, base))


def published_windows(spark: SparkSession, base: str) -> DataFrame:
    """Window totals that their own partition's final watermark has passed."""
    return windows.closed_windows(decoded_transactions(spark, base))


def late_flagged_windows(spark: SparkSession, base: str) -> DataFrame:
    """Published windows with the late events that corrected them."""
    return windows.late_flag(_log(spark, base))


def late_events(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Audit rows (time, partition, raw payload) for every late payment event, committed together with the window totals."""
    store = BatchStore(spark, folder or new_run_dir(spark, "late_events"))
    parsed = checkpointed(payments.parsed_records(_log(spark, base)))
    store.write(0, "merchant_agg", aggregates.aggregate_rows(windows.late_flag(None, parsed=parsed)))
    store.write(0, "late_events", windows.late_event_audit(None, parsed=parsed))
    store.commit(0)
    return store.read("late_events").drop("batch_id")


def current_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Stored aggregates with the whole log's published windows merged in."""
    stored = read_table(spark, base, "merchant_agg")
    return aggregates.agg_upsert(stored, windows.late_flag(_log(spark, base)))


def merged_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Merge the whole log's published windows into the stored aggregates once, write
    the merged table to a fresh folder, and return it."""
    path = f"{new_run_dir(spark, 'agg_upsert')}/merchant_agg"
    current_aggregates(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def kpis_today(spark: SparkSession, base: str) -> DataFrame:
    """Today's GMV, transaction count and exact number of active merchants."""
    return dashboard.kpis_today(current_aggregates(spark, base), DASHBOARD_AS_OF)


def late_corrections_today(spark: SparkSession, base: str) -> DataFrame:
    """Count of today's aggregate rows corrected by late data, with a badge status."""
    return dashboard.late_corrections_today(current_aggregates(spark, base), DASHBOARD_AS_OF)


def gmv_hourly_trend(spark: SparkSession, base: str) -> DataFrame:
    """GMV per hour over the trailing 24 hours, for the trend chart."""
    return dashboard.gmv_hourly_trend(current_aggregates(spark, base), DASHBOARD_AS_OF)


def merchant_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily GMV and transactions of the drill-down merchant over its whole history."""
    return dashboard.merchant_daily(current_aggregates(spark, base), DRILL_DOWN_MERCHANT)


def merchant_totals(spark: SparkSession, base: str) -> DataFrame:
    """All-time transactions and amount per merchant, largest first."""
    return dashboard.merchant_totals(current_aggregates(spark, base))


def top_merchants_today(spark: SparkSession, base: str) -> DataFrame:
    """Today's top ten merchants by GMV, ranked."""
    return dashboard.top_merchants_today(current_aggregates(spark, base), DASHBOARD_AS_OF)


def recent_windows(spark: SparkSession, base: str) -> DataFrame:
    """Every current aggregate row, newest window first."""
    return dashboard.recent_windows(current_aggregates(spark, base))


def rebuilt_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Discard the stored aggregates and rebuild them by replaying the whole log.

    Writes, in a fresh folder under the work folder: the new aggregate table
    (published windows, lateness by poll batch), offsets reset to each
    partition's log end, the late-events audit and the quarantined rejects.
    Returns the new aggregate table.
    """
    log = _log(spark, base)
    run = new_run_dir(spark, "agg_rebuild")
    # the outputs all start from the parsed log: parse and write it once
    parsed = checkpointed(payments.parsed_records(log))
    aggregates.aggregate_rows(windows.late_flag(None, parsed=parsed)).write.mode("overwrite").parquet(
        f"{run}/merchant_agg"
    )
    ends = parsed.groupBy("topic", "partition_id").agg((F.max("offset") + 1).alias("offset"))
    ends.select("topic", "partition_id", "offset", F.current_timestamp().alias("updated_at")).write.mode(
        "overwrite"
    ).parquet(f"{run}/offset_store")
    windows.late_event_audit(None, parsed=parsed).write.mode("overwrite").parquet(f"{run}/late_events")
    payments.keep_rejected(parsed).write.mode("overwrite").parquet(f"{run}/rejects")
    return spark.read.parquet(f"{run}/merchant_agg").select(*aggregates.AGG_COLUMNS)


def quarantined_validity(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Classify every record, quarantine the rejects with raw value and reason, store the next offsets, which
    rejects advance too, and return the classification."""
    run = folder or new_run_dir(spark, "quarantine")
    log = _log(spark, base)
    payments.rejected_records(log).write.mode("overwrite").parquet(f"{run}/rejects")
    read = log.where(F.col("topic") == payments.PAYMENT_TOPIC)
    offset_upsert(read_table(spark, base, "offset_store"), read, dt.datetime.now(dt.timezone.utc)).write.parquet(f"{run}/offset_store")
    return payments.valid_records(log)


def aggregates_by_date(spark: SparkSession, base: str) -> DataFrame:
    """The stored aggregates in one partition per window date, with the log's published windows merged in."""
    path = f"{new_run_dir(spark, 'merchant_agg')}/table"
    stored_aggregates.create_table(read_table(spark, base, "merchant_agg"), path)
    stored_aggregates.merge_totals(spark, path, windows.late_flag(_log(spark, base)), batch=1)
    return stored_aggregates.read_table(spark, path)


def refreshed_dashboard(spark: SparkSession, base: str, as_of: dt.datetime | None = STORED_AS_OF) -> DataFrame:
    """All dashboard panels from the stored aggregates alone, published as tables and read back as one.

    Without ``as_of`` the current time counts.
    """
    use_utc(spark)
    folder = new_run_dir(spark, "dashboard")
    stored_aggregates.publish_panels(stored_aggregates.dashboard_panels(read_table(spark, base, "merchant_agg"), as_of), folder)
    panels = stored_aggregates.published_panels(spark, folder)
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("panel"), "*") for name, rows in panels.items()])


def warehouse_payments(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Load the payment log into the warehouse at ``folder`` (or a new one) and return its payments."""
    folder = folder or new_run_dir(spark, "payments_warehouse")
    warehouse.load_payments(_log(spark, base), folder)
    return warehouse.loaded_payments(spark, folder)


def audited_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Stored window totals that differ from the consumed part of the payment log."""
    return reconciliation.agg_audit(read_table(spark, base, "merchant_agg"), _log(spark, base), read_table(spark, base, "offset_store"))
