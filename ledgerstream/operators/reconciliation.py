"""Check the stored merchant totals against the payment log they were computed from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions.timeutil import seconds
from ledgerstream.operators.payments import PAYMENT_TOPIC, txn_decode
from ledgerstream.operators.windows import LATENESS_SECONDS, WINDOW_SECONDS, merchant_window_agg

KEY = ["window_start", "partition_id", "merchant_id"]


def agg_audit(stored: DataFrame, log: DataFrame, offsets: DataFrame, topic: str = PAYMENT_TOPIC,
              size: int = WINDOW_SECONDS, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Windows whose stored count or amount differs from the consumed part of the log; an absent row counts as 0.

    Checked are the windows that the log still holds in full and that its consumed part has closed: those from a
    partition's first record on that end ``lateness`` seconds before its latest consumed payment.
    """
    # bounds and offsets have one row per log partition, so they are broadcast
    ends = F.broadcast(offsets.where(F.col("topic") == topic).groupBy("partition_id").agg(F.max("offset").alias("_end")))
    consumed = txn_decode(log, topic).join(ends, "partition_id").where("offset < _end")
    kept_from = log.where(F.col("topic") == topic).groupBy(F.col("partition").cast("int").alias("partition_id")).agg(F.min("timestamp").alias("_from"))
    closed_by = consumed.groupBy("partition_id").agg((F.max("event_time") - seconds(lateness)).alias("_until"))
    bounds = F.broadcast(kept_from.join(closed_by, "partition_id"))
    in_log = merchant_window_agg(consumed, size).select(*KEY, F.col("txn_count").alias("log_count"), F.col("total_amount").alias("log_amount"))
    in_table = stored.dropDuplicates(KEY).select(*KEY, F.col("txn_count").alias("stored_count"), F.col("total_amount").alias("stored_amount"))

    def filled(name: str, kind: str):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    both = in_table.join(in_log, KEY, "full").join(bounds, "partition_id").where(
        (F.col("window_start") >= F.col("_from")) & (F.col("window_start") + seconds(size) <= F.col("_until")))
    return both.select(*KEY, filled("stored_count", "long"), filled("log_count", "long"), filled("stored_amount", "decimal(28,2)"),
                       filled("log_amount", "decimal(28,2)")).where("stored_count <> log_count OR stored_amount <> log_amount")
