"""Log jobs: drain, resume, publish, ingest, offsets, lag, counts, compaction, lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators.payments import PAYMENT_TOPIC, txn_decode, txn_encode
from ledgerstream.session import new_run_dir, use_utc
from ledgerstream.sources import archive, lines, topics
from ledgerstream.sources.tables import read_table

OFFSETS_AS_OF = dt.datetime(2026, 3, 5, 0, 0, 0)
PUBLISH_TOPIC = "payments.txns.out"
PUBLISH_PARTITIONS = 4


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def drained(spark: SparkSession, base: str, partitions: list[int] | None = None) -> DataFrame:
    """Everything the payment topic holds now, optionally only some partitions."""
    return topics.topic_drain(_read(spark, base, "txn_log"), PAYMENT_TOPIC, partitions)


def resumed(spark: SparkSession, base: str) -> DataFrame:
    """Payment-topic records from each partition's stored next offset on."""
    return topics.topic_resume(_read(spark, base, "txn_log"), _read(spark, base, "offset_store"), PAYMENT_TOPIC)


def updated_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Consume the payment topic from the stored offsets and write the replaced offsets table."""
    offsets = _read(spark, base, "offset_store")
    read = topics.topic_resume(_read(spark, base, "txn_log"), offsets, PAYMENT_TOPIC)
    path = f"{new_run_dir(spark, 'offset_upsert')}/offset_store"
    topics.offset_upsert(offsets, read, OFFSETS_AS_OF).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lag(spark: SparkSession, base: str) -> DataFrame:
    """Stored offset, log end and lag per partition of the payment topic."""
    return topics.consumer_lag(_read(spark, base, "txn_log"), _read(spark, base, "offset_store"), PAYMENT_TOPIC)


def counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per partition of the payment topic; known empty partitions report 0."""
    known = _read(spark, base, "offset_store").filter(F.col("topic") == F.lit(PAYMENT_TOPIC))
    return topics.partition_counts(_read(spark, base, "txn_log"), PAYMENT_TOPIC, known)


def compacted(spark: SparkSession, base: str) -> DataFrame:
    """Compacted view of the ledger change log: last value per key, deletes removed."""
    return topics.latest_by_key(_read(spark, base, "ledger_cdc"))


def published(spark: SparkSession, base: str) -> DataFrame:
    """Encode the decoded payments, publish them to a new log folder, read it back."""
    encoded = txn_encode(txn_decode(_read(spark, base, "txn_log")))
    sink = topics.LogFolder(f"{new_run_dir(spark, 'topic_publish')}/log")
    topics.publish(encoded, sink, PUBLISH_TOPIC, PUBLISH_PARTITIONS)
    return topics.read_log(spark, sink).select("topic", "partition", "offset", "key", "value")


def split_lines(spark: SparkSession, base: str) -> DataFrame:
    """Text-log lines split at the first ':' into key and value."""
    log = _read(spark, base, "line_log").filter(F.col("topic") == F.lit("demo.lines"))
    return lines.keyed_line_split(log)


def formatted_lines(spark: SparkSession, base: str) -> DataFrame:
    """``key:value`` lines of the text log, also written as text files."""
    formatted = lines.keyed_line_format(_read(spark, base, "line_log"))
    lines.write_lines(formatted, f"{new_run_dir(spark, 'keyed_line_format')}/lines")
    return formatted


def archived(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Archive the payment, text and ledger logs at ``path`` (or a new folder) and return the archive's manifest."""
    path = path or f"{new_run_dir(spark, 'log_archive')}/records"
    for name in ("txn_log", "line_log", "ledger_cdc"):
        archive.archive_log(_read(spark, base, name), name, path)
    return archive.manifest(spark, path)
