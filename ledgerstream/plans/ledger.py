"""Ledger change-capture jobs over ``ledger_rows`` (snapshot) and ``ledger_cdc`` (changes)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.operators import cdc
from ledgerstream.session import new_run_dir, use_utc
from ledgerstream.sources.tables import read_table

SNAPSHOT_SCN = 0
SNAPSHOT_TS = dt.datetime(2026, 3, 1, 0, 0, 0)
ROUTED_TABLES = ["BANK.TRANSACTIONS"]
TOPIC_PREFIX = "cdc.bank"


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def decoded_changes(spark: SparkSession, base: str) -> DataFrame:
    """Typed change rows of the ledger table with before and after images."""
    return cdc.cdc_decode(_read(spark, base, "ledger_cdc"))


def routed(spark: SparkSession, base: str) -> DataFrame:
    """Change records of the captured ledger table with the topic each belongs to."""
    return cdc.cdc_route(_read(spark, base, "ledger_cdc"), ROUTED_TABLES, TOPIC_PREFIX)


def snapshot_events(spark: SparkSession, base: str) -> DataFrame:
    """The ledger snapshot as read events ordered before live changes."""
    return cdc.cdc_snapshot(_read(spark, base, "ledger_rows"), SNAPSHOT_SCN, SNAPSHOT_TS)


def with_tombstones(spark: SparkSession, base: str) -> DataFrame:
    """The change log as published, each delete followed by a tombstone."""
    return cdc.cdc_tombstones(decoded_changes(spark, base))


def row_images(spark: SparkSession, base: str) -> DataFrame:
    """Ledger updates with both images and the columns that changed."""
    return cdc.cdc_row_images(decoded_changes(spark, base))


def current_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The current ledger table from snapshot plus changes (not written)."""
    return cdc.cdc_apply(snapshot_events(spark, base), decoded_changes(spark, base))


def rebuilt_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the ledger table, write it, and return the written table."""
    path = f"{new_run_dir(spark, 'cdc_apply')}/ledger"
    current_ledger(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def account_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rows, net amount and withdrawals per ledger account after all changes."""
    return cdc.ledger_account_totals(current_ledger(spark, base))


def history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every ledger row with its validity times, written and read back."""
    path = f"{new_run_dir(spark, 'ledger_history')}/history"
    cdc.ledger_history(snapshot_events(spark, base), decoded_changes(spark, base)).write.parquet(path)
    return spark.read.parquet(path)
