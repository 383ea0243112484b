"""Archive message logs by day, so that records can be replayed after their topic has dropped them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.functions.scan import running_max
from ledgerstream.sources.topics import LOG_SCHEMA

RECORD_KEY = ["topic", "partition", "offset"]


def archive_log(log: DataFrame, name: str, path: str) -> None:
    """Add the records of a log to the archive under ``name`` and the UTC date of their broker timestamp.

    Records that the archive has already are left out, and only the days in the log are searched for them.
    """
    spark = log.sparkSession
    rows = log.select(F.lit(name).alias("log"), F.to_date("timestamp").alias("day"), *LOG_SCHEMA.names)
    try:
        stored = spark.read.parquet(path).where(F.col("log") == name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        days = [row.day for row in rows.select("day").distinct().collect()]  # one value per day
        rows = rows.join(stored.where(F.col("day").isin(days)).select("day", *RECORD_KEY), ["day", *RECORD_KEY], "left_anti").select(rows.columns)
    rows.hint("rebalance", "day").write.mode("append").partitionBy("log", "day").parquet(path)


def archived_log(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The archived records of one log, as the log held them, with their ``day`` to choose files by."""
    return spark.read.parquet(path).where(F.col("log") == name).select(*LOG_SCHEMA.names, "day")


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """Records, offset range and skipped offsets of each archived log partition and day."""
    keys = ["log", "topic", "partition"]
    records = running_max(spark.read.parquet(path).select(*keys, "day", "offset"), keys, "offset", "offset", "_upto", "_before")
    return records.groupBy("log", "topic", F.col("partition").cast("int").alias("partition_id"), "day").agg(
        F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(F.coalesce(F.col("offset") - F.col("_before") - 1, F.lit(0))).alias("missing_offsets"))
