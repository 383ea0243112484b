"""The stored merchant aggregate table: additive merge and rebuild inputs.

``merchant_agg`` holds one row per (window_start, merchant_id, partition_id)
with ``txn_count``, ``total_amount DECIMAL(18,2)`` and ``is_late`` ('Y' or
NULL).  Producers send without a key, so a merchant is spread over log
partitions and every row is a partial sum that readers add up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.operators.windows import WINDOW_SECONDS

AGG_KEY = ["window_start", "merchant_id", "partition_id"]
AGG_COLUMNS = ["window_start", "window_end", "partition_id", "merchant_id", "txn_count", "total_amount", "is_late"]


def agg_upsert(stored: DataFrame, delta: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Additively merge window totals ``delta`` into ``stored``.

    On a key match counts and amounts are added (a NULL stored value counts as
    0) and ``is_late`` is 'Y' when either side has it; unmatched stored rows
    are unchanged and unmatched deltas are inserted.  Repeated copies of a
    stored row count once.  One shuffle: both sides are tagged, unioned and
    aggregated on the key, with map-side partial aggregation.

    An additive merge is not idempotent: each delta must be applied once.
    """
    stored_side = stored.select(
        *AGG_KEY,
        F.col("window_end").alias("s_end"),
        F.col("txn_count").alias("s_count"),
        F.col("total_amount").alias("s_amount"),
        F.col("is_late").alias("s_late"),
        F.lit(None).cast("bigint").alias("d_count"),
        F.lit(None).cast("decimal(28,2)").alias("d_amount"),
        F.lit(False).alias("d_late"),
        F.lit(True).alias("from_stored"),
        F.lit(False).alias("from_delta"),
    )
    delta_side = delta.select(
        *AGG_KEY,
        F.lit(None).cast("timestamp").alias("s_end"),
        F.lit(None).cast("bigint").alias("s_count"),
        F.lit(None).cast("decimal(18,2)").alias("s_amount"),
        F.lit(None).cast("string").alias("s_late"),
        F.col("txn_count").cast("bigint").alias("d_count"),
        F.col("total_amount").cast("decimal(28,2)").alias("d_amount"),
        F.coalesce(F.col("is_late") == F.lit("Y"), F.lit(False)).alias("d_late"),
        F.lit(False).alias("from_stored"),
        F.lit(True).alias("from_delta"),
    )
    merged = stored_side.unionByName(delta_side).groupBy(*AGG_KEY).agg(
        # stored copies of one key are identical, so any of them is the value
        F.max("s_end").alias("s_end"),
        F.max("s_count").alias("s_count"),
        F.max("s_amount").alias("s_amount"),
        F.max("s_late").alias("s_late"),
        F.sum("d_count").alias("d_count"),
        F.sum("d_amount").alias("d_amount"),
        F.bool_or("d_late").alias("d_late"),
        F.bool_or("from_stored").alias("from_stored"),
        F.bool_or("from_delta").alias("from_delta"),
    )
    end = F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(size))
    has_delta = F.col("from_delta")
    return merged.select(
        "window_start",
        F.when(has_delta, end).otherwise(F.col("s_end")).alias("window_end"),
        F.col("partition_id").cast("int").alias("partition_id"),
        "merchant_id",
        F.when(has_delta, F.coalesce(F.col("s_count"), F.lit(0)) + F.col("d_count"))
        .otherwise(F.col("s_count")).cast("bigint").alias("txn_count"),
        F.when(has_delta, F.coalesce(F.col("s_amount"), F.lit(0)) + F.col("d_amount"))
        .otherwise(F.col("s_amount")).cast("decimal(18,2)").alias("total_amount"),
        F.when(has_delta, F.when((F.col("s_late") == F.lit("Y")) | F.col("d_late"), F.lit("Y")))
        .otherwise(F.col("s_late")).alias("is_late"),
    )


def aggregate_rows(late_flagged: DataFrame) -> DataFrame:
    """Rows of the stored-table layout from published, late-flagged windows."""
    return late_flagged.select(
        "window_start", "window_end", F.col("partition_id").cast("int"), "merchant_id",
        F.col("txn_count").cast("bigint"), F.col("total_amount").cast("decimal(18,2)"), "is_late",
    )
