"""Continuous jobs, run to the end of their input.

Each job streams its feed from the table folder, commits batches into a fresh
run folder under the session's checkpoint folder, stops once the input is
drained (``availableNow``), and returns the table it maintains.  Run with a
processing-time trigger instead, the same functions keep the tables current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.operators import aml, cdc, ews, fraud
from ledgerstream.plans.ledger import ROUTED_TABLES, SNAPSHOT_SCN, SNAPSHOT_TS
from ledgerstream.plans.payments import DASHBOARD_AS_OF
from ledgerstream.session import new_run_dir, use_utc
from ledgerstream.sources.tables import read_table, stream_path, table_path
from ledgerstream.sources.topics import LOG_SCHEMA, RECORD_COLUMNS
from ledgerstream.streaming import feeds as feed_jobs
from ledgerstream.streaming import ledger as ledger_job
from ledgerstream.streaming import payments as payment_job
from ledgerstream.streaming import polls, rules
from ledgerstream.streaming.store import BatchStore

MICROS = 1_000_000
# A batch takes files up to this size in all, at least one.  Each batch has fixed costs, and a feed may come in many
# small files, so a backlog is cut by its size and not by its number of files.
BATCH_BYTES = 1 << 30
# A rule also reads and rescores the stored history around a batch's rows, so a backlog in many batches is scored many
# times.  Its batches may be so many times as large.
RULE_BATCHES = 16


def _stream(spark: SparkSession, base: str, name: str, schema=None, batches: int = 1) -> DataFrame:
    use_utc(spark)
    schema = schema or read_table(spark, base, name).schema
    return (
        spark.readStream.schema(schema).option("maxBytesPerTrigger", batches * BATCH_BYTES)
        .parquet(stream_path(table_path(base, name)))
    )


def topic_stream(spark: SparkSession, base: str) -> DataFrame:
    """Copy the payment topic, record columns unchanged, and return the copy."""
    from pyspark.sql import functions as F

    run = new_run_dir(spark, "topic_stream")
    stream = _stream(spark, base, "txn_log", LOG_SCHEMA).filter(F.col("topic") == F.lit("payments.txns"))
    feed_jobs.start_topic_copy(stream.select(*RECORD_COLUMNS), f"{run}/out", f"{run}/checkpoint",
                               available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/out")


def log_polls(spark: SparkSession, base: str) -> DataFrame:
    """The payment log from the stored offsets on, worked off in polls of 500 records per partition."""
    run = new_run_dir(spark, "log_polls")
    use_utc(spark)
    log = spark.readStream.schema(LOG_SCHEMA).parquet(stream_path(table_path(base, "txn_log")))
    polls.start(log, run, read_table(spark, base, "offset_store"), available_now=True).awaitTermination()
    return polls.finished_polls(spark, run)


def merchant_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """The continuous aggregation from the stored offsets, merged into the stored table."""
    run = new_run_dir(spark, "streaming_merchant_agg")
    offsets = read_table(spark, base, "offset_store")
    payment_job.start(spark, _stream(spark, base, "txn_log", LOG_SCHEMA), f"{run}/store", f"{run}/checkpoint",
                      offsets=offsets, available_now=True).awaitTermination()
    return payment_job.aggregate_table(BatchStore(spark, f"{run}/store"), read_table(spark, base, "merchant_agg"))


def live_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard refresh job; returns the KPI table after the last refresh."""
    run = new_run_dir(spark, "live_kpis")
    stored = read_table(spark, base, "merchant_agg")
    payment_job.start(
        spark, _stream(spark, base, "txn_log", LOG_SCHEMA), f"{run}/store", f"{run}/checkpoint",
        offsets=read_table(spark, base, "offset_store"), stored=stored, refresh_as_of=DASHBOARD_AS_OF,
        dashboard_tables=True, available_now=True,
    ).awaitTermination()
    store = BatchStore(spark, f"{run}/store")
    if store.committed() is None:
        payment_job.refresh_dashboard(store, stored, DASHBOARD_AS_OF)
    return payment_job.dashboard_table(store, "kpis")


def ledger_sync(spark: SparkSession, base: str) -> DataFrame:
    """Keep a copy of the ledger table current from its change stream."""
    run = new_run_dir(spark, "cdc_table_sync")
    snapshot = cdc.cdc_snapshot(read_table(spark, base, "ledger_rows"), SNAPSHOT_SCN, SNAPSHOT_TS)
    ledger_job.start(spark, _stream(spark, base, "ledger_cdc", LOG_SCHEMA), snapshot, f"{run}/store",
                     f"{run}/checkpoint", tables=ROUTED_TABLES, available_now=True).awaitTermination()
    return ledger_job.current_table(BatchStore(spark, f"{run}/store"))


def unified_events(spark: SparkSession, base: str) -> DataFrame:
    """Card, core-banking and app feeds merged continuously, redeliveries dropped."""
    run = new_run_dir(spark, "streaming_channel_union")
    stream = feed_jobs.unified_stream(
        _stream(spark, base, "card_feed"), _stream(spark, base, "core_feed"), _stream(spark, base, "app_feed")
    )
    feed_jobs.start_unified(stream, f"{run}/events", f"{run}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{run}/events")


def hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Per-merchant hourly sales kept current from the card feed as it arrives."""
    run = new_run_dir(spark, "streaming_merchant_hourly_sales")
    feed_jobs.start_hourly_sales(spark, feed_jobs.hourly_sales_stream(_stream(spark, base, "card_feed")),
                                 f"{run}/store", f"{run}/checkpoint", available_now=True).awaitTermination()
    table = feed_jobs.hourly_sales_table(BatchStore(spark, f"{run}/store"))
    if table is None:
        return spark.createDataFrame([], "merchant_id string, hour_start timestamp, sales decimal(28,2), txn_count bigint")
    return table


def _run_rule(spark: SparkSession, base: str, feed: str, name: str, rule: rules.IncrementalRule,
              empty_schema: str) -> DataFrame:
    run = new_run_dir(spark, name)
    rules.start(spark, rule, _stream(spark, base, feed, batches=RULE_BATCHES), f"{run}/store", f"{run}/checkpoint",
                available_now=True).awaitTermination()
    result = rules.current_results(BatchStore(spark, f"{run}/store"), rule)
    return result if result is not None else spark.createDataFrame([], empty_schema)


VELOCITY_RULE = rules.IncrementalRule(
    id_col="auth_id", prepare=fraud.velocity_input, score=fraud.velocity_scored,
    outputs=["customer_id", "event_ts", "withdrawals", "countries"], lookback_us=60 * MICROS,
)
STRUCTURING_RULE = rules.IncrementalRule(
    id_col="txn_ref", prepare=aml.structuring_input, score=aml.structuring_scored,
    outputs=["customer_id", "booked_at", "deposits", "deposit_total"], lookback_us=72 * 3600 * MICROS,
)
RAPID_RULE = rules.IncrementalRule(
    id_col="txn_ref", prepare=aml.rapid_input, score=aml.rapid_scored,
    outputs=["customer_id", "booked_at", "amount_in", "amount_out"], lookback_us=0,
    lookahead_us=24 * 3600 * MICROS,
)
WITHDRAWAL_RULE = rules.IncrementalRule(
    id_col="auth_id", prepare=ews.withdrawal_input, score=ews.withdrawal_scored,
    outputs=["customer_id", "event_ts", "amount", "prior_mean"], lookback_us=None,
)


def velocity_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The ATM velocity rule run continuously over the card feed."""
    return _run_rule(spark, base, "card_feed", "streaming_fraud_velocity", VELOCITY_RULE,
                     "auth_id string, customer_id bigint, event_ts timestamp, withdrawals bigint, countries bigint")


def structuring_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The structuring rule run continuously over core-banking postings."""
    return _run_rule(spark, base, "core_feed", "streaming_aml_structuring", STRUCTURING_RULE,
                     "txn_ref string, customer_id bigint, booked_at timestamp, deposits bigint, deposit_total decimal(28,2)")


def rapid_movement_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The rapid-movement rule run continuously over core-banking postings."""
    return _run_rule(spark, base, "core_feed", "streaming_aml_rapid_movement", RAPID_RULE,
                     "txn_ref string, customer_id bigint, booked_at timestamp, amount_in decimal(18,2), amount_out decimal(28,2)")


def withdrawal_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The abnormal-withdrawal rule run continuously over the card feed."""
    return _run_rule(spark, base, "card_feed", "streaming_abnormal_withdrawal", WITHDRAWAL_RULE,
                     "auth_id string, customer_id bigint, event_ts timestamp, amount decimal(18,2), prior_mean double")


def authorization_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Authorisation scoring run continuously over the card feed."""
    holders = read_table(spark, base, "account_holders")
    rule = rules.IncrementalRule(
        id_col="auth_id", prepare=fraud.authorization_input,
        score=lambda rows: fraud.authorization_scored(rows, holders),
        outputs=["customer_id", "event_ts", "risk_score", "decision"], lookback_us=600 * MICROS,
    )
    return _run_rule(spark, base, "card_feed", "streaming_card_authorization", rule,
                     "auth_id string, customer_id bigint, event_ts timestamp, risk_score int, decision string")
