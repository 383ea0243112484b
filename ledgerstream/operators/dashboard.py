"""Merchant dashboard queries over the current aggregate table.

"Today" starts at midnight UTC of ``as_of`` with no upper bound, so windows
after ``as_of`` still count; the trailing-day trend starts exactly 24 hours
before ``as_of`` and so begins with a partial hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions.timeutil import ts_lit, utc


def _ts(value: dt.datetime) -> F.Column:
    return ts_lit(value)


def since_midnight(agg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows with ``window_start`` at or after midnight of ``as_of``'s day."""
    return agg.filter(F.col("window_start") >= F.date_trunc("day", _ts(as_of)))


def trailing_day(agg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows with ``window_start`` at or after ``as_of`` minus 24 hours."""
    return agg.filter(F.col("window_start") >= _ts(utc(as_of) - dt.timedelta(days=1)))


def for_merchant(agg: DataFrame, merchant_id: str) -> DataFrame:
    return agg.filter(F.col("merchant_id") == F.lit(merchant_id))


def kpis_today(agg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: ``total_gmv, total_txns, active_merchants`` (exact); zeros on an empty day."""
    return since_midnight(agg, as_of).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_gmv"),
        F.coalesce(F.sum("txn_count"), F.lit(0)).cast("bigint").alias("total_txns"),
        F.count_distinct("merchant_id").cast("bigint").alias("active_merchants"),
    )


def late_corrections_today(agg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: today's aggregate rows corrected by late data, and a badge status."""
    counted = since_midnight(agg, as_of).agg(
        F.count_if(F.col("is_late") == F.lit("Y")).cast("bigint").alias("late_count")
    )
    return counted.select(
        "late_count",
        F.when(F.col("late_count") == 0, F.lit("ALL_FINALIZED")).otherwise(F.lit("LATE_CORRECTIONS")).alias("status"),
    )


def gmv_hourly_trend(agg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """GMV per UTC hour over the trailing 24 hours, ascending; empty hours absent."""
    return (
        trailing_day(agg, as_of)
        .groupBy(F.date_trunc("hour", F.col("window_start")).alias("hour_slot"))
        .agg(F.sum("total_amount").cast("decimal(28,2)").alias("gmv"))
        .orderBy("hour_slot")
    )


def merchant_daily(agg: DataFrame, merchant_id: str) -> DataFrame:
    """One merchant's daily GMV and transactions over all history, ascending."""
    return (
        for_merchant(agg, merchant_id)
        .groupBy(F.to_date(F.col("window_start")).alias("business_date"))
        .agg(
            F.sum("total_amount").cast("decimal(28,2)").alias("gmv"),
            F.sum("txn_count").cast("bigint").alias("txns"),
        )
        .orderBy("business_date")
    )


def merchant_totals(agg: DataFrame) -> DataFrame:
    """All-time count and amount per merchant, largest amount first."""
    return (
        agg.groupBy("merchant_id")
        .agg(
            F.sum("txn_count").cast("bigint").alias("no_of_txns"),
            F.sum("total_amount").cast("decimal(28,2)").alias("aggregated_amount"),
        )
        .orderBy(F.desc("aggregated_amount"), F.asc("merchant_id"))
    )


def top_merchants_today(agg: DataFrame, as_of: dt.datetime, top_n: int = 10) -> DataFrame:
    """Today's top merchants by GMV with a 1-based rank; ties go to the smaller id.

    The limit is the feature here.  ``orderBy().limit()`` plans as a top-k per
    task, so only ``top_n`` rows per task reach the single final task that
    assigns ranks.
    """
    per_merchant = since_midnight(agg, as_of).groupBy("merchant_id").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("gmv"),
        F.sum("txn_count").cast("bigint").alias("txns"),
    )
    top = per_merchant.orderBy(F.desc("gmv"), F.asc("merchant_id")).limit(top_n)
    order = Window.orderBy(F.desc("gmv"), F.asc("merchant_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "merchant_id", "gmv", "txns"
    ).orderBy("rank")


def recent_windows(agg: DataFrame) -> DataFrame:
    """Every aggregate row, newest window first."""
    return agg.orderBy(F.desc("window_start"))
