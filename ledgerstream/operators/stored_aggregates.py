"""The merchant aggregate table stored by date, and the dashboard panels computed from it alone."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.functions.timeutil import utc
from ledgerstream.operators import dashboard
from ledgerstream.operators.aggregates import AGG_COLUMNS, AGG_KEY, agg_upsert
from ledgerstream.session import checkpointed

DATED = ["window_date", *AGG_COLUMNS]
PANELS = ("KPIS", "LATE", "RANKING", "TREND", "DAILY")


def _dated(agg: DataFrame) -> DataFrame:
    return agg.withColumn("window_date", F.to_date("window_start"))


def create_table(agg: DataFrame, path: str) -> None:
    """Write the aggregate rows to ``path``, one partition for each UTC date of their windows."""
    _dated(agg.dropDuplicates(AGG_KEY)).select(*DATED, F.lit(0).cast("long").alias("merged")).repartition("window_date").write.partitionBy("window_date").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with their ``window_date``; a filter on it reads only the files of those dates."""
    return spark.read.parquet(path).select(DATED)


def merge_totals(spark: SparkSession, path: str, totals: DataFrame, batch: int) -> list[dt.date]:
    """Add window totals to the stored table and return the dates rewritten: those of the totals' windows.

    Batches are numbered upwards from 1.  Each date remembers the last one merged into it, so that a batch
    repeated after a failure changes only the dates that the failure left out.
    """
    totals = checkpointed(_dated(totals))
    touched = [r.window_date for r in totals.select("window_date").distinct().collect()]
    stored = spark.read.parquet(path).where(F.col("window_date").isin(touched))
    done = {r.window_date for r in stored.where(F.col("merged") >= batch).select("window_date").distinct().collect()}
    due = sorted(set(touched) - done)
    if due:
        merged = _dated(agg_upsert(stored.where(F.col("window_date").isin(due)), totals.where(F.col("window_date").isin(due))))
        rows = checkpointed(merged.select(*DATED, F.lit(batch).cast("long").alias("merged")))  # the files read are replaced
        rows.repartition("window_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_date").parquet(path)
    return due


def dashboard_panels(agg: DataFrame, as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Each panel's rows from the stored aggregates, for ``as_of`` or else the current time.

    All have merchant_id, slot, gmv, txns and entries: KPIS counts today's merchants in ``entries``, LATE the
    corrected rows, RANKING the rank of today's top ten, TREND the rows of each hour of the last 24, and DAILY
    the rows of each day of the merchants in the ranking.
    """
    as_of = utc(as_of or dt.datetime.now(dt.timezone.utc))
    today = dashboard.since_midnight(agg, as_of)
    ranking = dashboard.top_merchants_today(agg, as_of)
    nobody, never = F.lit(None).cast("string").alias("merchant_id"), F.lit(None).cast("timestamp").alias("slot")
    sums = [F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("gmv"), F.coalesce(F.sum("txn_count"), F.lit(0)).cast("long").alias("txns")]
    rows = F.count("*").alias("entries")
    hour, day = F.date_trunc("hour", "window_start").alias("slot"), F.date_trunc("day", "window_start").alias("slot")
    panels = {
        "KPIS": today.agg(*sums, F.count_distinct("merchant_id").alias("entries")).select(nobody, never, "*"),
        "LATE": today.where("is_late = 'Y'").agg(*sums, rows).select(nobody, never, "*"),
        "RANKING": ranking.select("merchant_id", never, F.coalesce("gmv", F.lit(0)).cast("decimal(28,2)").alias("gmv"),
                                  F.coalesce("txns", F.lit(0)).cast("long").alias("txns"), F.col("rank").cast("long").alias("entries")),
        "TREND": dashboard.trailing_day(agg, as_of).groupBy(hour).agg(*sums, rows).select(nobody, "*"),
        "DAILY": agg.join(F.broadcast(ranking.select("merchant_id")), "merchant_id").groupBy("merchant_id", day).agg(*sums, rows)}
    return {name: panels[name] for name in PANELS}


def publish_panels(panels: dict[str, DataFrame], folder: str) -> None:
    """Write one table per panel under a new version, then name that version to readers in one small commit."""
    version = uuid.uuid4().hex
    for name, rows in panels.items():
        rows.write.parquet(f"{folder}/versions/{version}/{name}")
    spark = next(iter(panels.values())).sparkSession
    named = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(version).alias("version"))
    named.coalesce(1).write.mode("append").parquet(f"{folder}/published")


def published_panels(spark: SparkSession, folder: str, names: Iterable[str] = PANELS) -> dict[str, DataFrame]:
    """The panels of the version published last, whatever is being written meanwhile; none before the first."""
    try:
        last = spark.read.parquet(f"{folder}/published").agg(F.max_by("version", "published_at")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {name: spark.read.parquet(f"{folder}/versions/{last}/{name}") for name in names}
