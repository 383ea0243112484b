"""Read the stored tables the jobs work on.

Tables are Parquet folders or files named ``<base>/<name>.parquet``.  Readers
select the declared columns so a projection reaches the scan, and never infer
schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each table, in their stored order.
TABLE_COLUMNS = {
    "txn_log": ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    "line_log": ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    "ledger_cdc": ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    "ledger_rows": ["id", "account_id", "amount", "transaction_type", "transaction_date", "description"],
    "merchant_agg": [
        "window_start", "window_end", "partition_id", "merchant_id", "txn_count", "total_amount", "is_late",
    ],
    "offset_store": ["topic", "partition_id", "offset", "updated_at"],
    "card_feed": [
        "auth_id", "customer_id", "card_last4", "event_ts", "received_at", "terminal_type", "merchant_id",
        "mcc", "terminal_country", "amount", "currency", "response_code", "is_disputed",
    ],
    "core_feed": [
        "txn_ref", "customer_id", "booked_at", "posted_at", "txn_code", "direction", "amount", "currency",
        "counterparty_id", "loan_id", "narrative", "branch_country",
    ],
    "app_feed": [
        "session_event_id", "customer_id", "event_ts", "received_at", "action", "amount", "merchant_id",
        "device_os", "app_version", "attrs",
    ],
    "account_holders": ["customer_id", "display_name", "home_country", "segment", "opened_on", "opening_balance"],
    "loan_schedule": ["loan_id", "customer_id", "instalment_no", "due_date", "emi_amount"],
    "offer_rules": ["rule_id", "channel", "trigger_code", "min_amount", "offer_code", "priority", "active"],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns."""
    df = spark.read.parquet(table_path(base, name))
    columns = TABLE_COLUMNS.get(name)
    return df.select(*columns) if columns else df


def stream_path(path: str) -> str:
    """A path the streaming file source accepts.

    The file source lists a folder; a table stored as one Parquet file is
    turned into a one-file glob of itself.
    """
    import os

    if "://" not in path and os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a stored table from a database, split into parallel range reads on a
    numeric column (such as a ledger id) when ``partition_column`` is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()
