"""Split a key's timeline into buckets so time-window rules do not need one task per key.

A rule whose result for a row at time ``t`` depends only on the same key's rows
in ``[t - lookback, t + lookahead]`` can be computed inside partitions of
``(key, bucket)``: every row is placed in its own bucket as an *owner* row,
and copied as *context* into the neighbouring bucket whose owners can see it.
With ``bucket >= lookback + lookahead`` a row has at most two copies, and the
result for the owner rows is exact.  A key holding a third of all rows is then
spread over as many tasks as its timeline has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_COL = "_tb"
OWNER_COL = "_tb_owner"


def bucketed(df: DataFrame, ts_micros: str, lookback_us: int, lookahead_us: int, bucket_us: int) -> DataFrame:
    """Rows with ``_tb`` (bucket) and ``_tb_owner``; context copies have ``_tb_owner = false``."""
    if bucket_us < lookback_us + lookahead_us:
        raise ValueError("bucket must cover lookback + lookahead")
    t = F.col(ts_micros)
    own = F.floor(t / F.lit(bucket_us))
    next_bucket = F.floor((t + F.lit(lookback_us)) / F.lit(bucket_us))
    prev_bucket = F.floor((t - F.lit(lookahead_us)) / F.lit(bucket_us))
    copies = F.array_distinct(F.array(
        F.struct(own.alias("b"), F.lit(True).alias("o")),
        F.struct(next_bucket.alias("b"), F.lit(False).alias("o")),
        F.struct(prev_bucket.alias("b"), F.lit(False).alias("o")),
    ))
    exploded = df.withColumn("_tb_copy", F.explode(copies))
    return (
        exploded.filter(F.col("_tb_copy.o") | (F.col("_tb_copy.b") != own))
        .withColumn(BUCKET_COL, F.col("_tb_copy.b"))
        .withColumn(OWNER_COL, F.col("_tb_copy.o"))
        .drop("_tb_copy")
    )


def owners(df: DataFrame) -> DataFrame:
    return df.filter(F.col(OWNER_COL)).drop(BUCKET_COL, OWNER_COL)
