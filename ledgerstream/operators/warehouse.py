"""The payment warehouse: each payment once, by business date, however often its message was sent or its log loaded."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators.payments import keep_rejected, keep_valid, parsed_records
from ledgerstream.session import checkpointed

FIELDS = ["txn_id", "merchant_id", "account_id", "amount", "currency", "event_time", "business_date"]
PAYMENT_COLUMNS = ["partition_id", "offset", *FIELDS, "copies"]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def clean_code(name: str):
    """A code without spaces around it, in upper case."""
    return F.upper(F.trim(F.col(name)))


def payment_records(parsed: DataFrame) -> DataFrame:
    """Valid log records with clean codes and business date; ``message`` holds the bytes that make copies one payment.

    Records without a ``txn_id`` have no ``message``: each is a payment of its own.
    """
    valid = keep_valid(parsed, ["partition_id", "offset", "timestamp", "value", *FIELDS[:-1]])
    return valid.select(
        F.col("partition_id").cast("int"), "offset", "timestamp", F.when(F.col("txn_id").isNotNull(), F.col("value")).alias("message"),
        "txn_id", clean_code("merchant_id").alias("merchant_id"), "account_id", "amount", clean_code("currency").alias("currency"),
        "event_time", F.to_date("event_time").alias("business_date"))


def payments_once(records: DataFrame) -> DataFrame:
    """One row per payment, placed where its earliest copy lies, with the number of ``copies``.

    Copies are counted before the shuffle, so a message sent a million times is no hot key.
    """
    alone = F.when(F.col("message").isNull(), F.struct("partition_id", "offset"))
    place = F.struct("timestamp", "partition_id", "offset")
    return records.groupBy("message", alone.alias("alone"), *FIELDS).agg(F.min(place).alias("first"), F.count("*").alias("copies")).select(
        "first.partition_id", "first.offset", *FIELDS, "copies")


def load_payments(log: DataFrame, folder: str) -> None:
    """Load a payment log into ``folder``: ``records`` and ``payments`` by business date, and ``rejects``.

    Each log record is kept once, so loading the same or an overlapping log again changes no payment, and copies that
    arrive with a later log are counted.  Only the business dates in the log are compared and written again, all of
    them, so that repeating a load that failed half-way completes it.
    """
    spark = log.sparkSession
    parsed = checkpointed(parsed_records(log))
    records, place = payment_records(parsed), ["partition_id", "offset"]
    dates = [row.business_date for row in records.select("business_date").distinct().collect()]  # one value per day
    known = _stored(spark, f"{folder}/records")
    fresh = records if known is None else records.join(
        known.where(F.col("business_date").isin(dates)).select("business_date", *place), ["business_date", *place], "left_anti")
    # rebalanced, a day has few files, and a busy day is still written by several tasks
    fresh.select(records.columns).hint("rebalance", "business_date").write.mode("append").partitionBy("business_date").parquet(f"{folder}/records")
    loaded = _stored(spark, f"{folder}/records").where(F.col("business_date").isin(dates))
    (payments_once(loaded).hint("rebalance", "business_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("business_date").parquet(f"{folder}/payments"))
    rejects, quarantined = keep_rejected(parsed), _stored(spark, f"{folder}/rejects")
    if quarantined is not None:
        rejects = rejects.join(quarantined.select("topic", *place), ["topic", *place], "left_anti")
    rejects.write.mode("append").parquet(f"{folder}/rejects")


def loaded_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The payments of the warehouse; a filter on ``business_date`` reads only the files of those days."""
    return spark.read.parquet(f"{folder}/payments").select(*PAYMENT_COLUMNS)
