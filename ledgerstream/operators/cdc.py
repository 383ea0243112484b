"""Change data capture of the ledger table ``BANK.TRANSACTIONS``.

Change records arrive as JSON envelopes ``{before, after, source{schema,
table, scn}, op, ts_ms}``, optionally wrapped as ``{"schema": ..., "payload":
...}``.  Row images carry ``ID, ACCOUNT_ID, AMOUNT`` as strings and
``TRANSACTION_DATE`` as epoch microseconds.  ``op`` is ``r`` (snapshot read),
``c``, ``u`` or ``d``; each delete is followed by a tombstone (same key, NULL
value).  ``scn`` orders changes; compare it as a number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstream.functions.timeutil import ts_lit

LEDGER_TOPIC = "cdc.bank.BANK.TRANSACTIONS"
LEDGER_COLUMNS = ["id", "account_id", "amount", "transaction_type", "transaction_date", "description"]
IMAGE_TYPE = (
    "struct<id:bigint,account_id:bigint,amount:decimal(15,2),transaction_type:string,"
    "transaction_date:timestamp,description:string>"
)

_RAW_IMAGE = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["ID", "ACCOUNT_ID", "AMOUNT", "TRANSACTION_TYPE", "TRANSACTION_DATE", "DESCRIPTION"]
])
_ENVELOPE_FIELDS = [
    T.StructField("before", _RAW_IMAGE),
    T.StructField("after", _RAW_IMAGE),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.StringType()),
    T.StructField("source", T.StructType([
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("scn", T.StringType()),
    ])),
]
# An envelope either bare or inside {"schema": ..., "payload": <envelope>}.
_MESSAGE = T.StructType(_ENVELOPE_FIELDS + [T.StructField("payload", T.StructType(_ENVELOPE_FIELDS))])

CHANGE_OPS = ["r", "c", "u", "d"]


def _envelope(value: Column) -> Column:
    msg = F.from_json(value.cast("string"), _MESSAGE)
    bare = F.struct(*[msg[f.name].alias(f.name) for f in _ENVELOPE_FIELDS])
    return F.when(msg["payload"].isNotNull(), msg["payload"]).otherwise(bare)


def _typed_image(raw: Column) -> Column:
    image = F.struct(
        raw["ID"].try_cast("bigint").alias("id"),
        raw["ACCOUNT_ID"].try_cast("bigint").alias("account_id"),
        raw["AMOUNT"].try_cast("decimal(15,2)").alias("amount"),
        raw["TRANSACTION_TYPE"].alias("transaction_type"),
        F.timestamp_micros(raw["TRANSACTION_DATE"].try_cast("bigint")).alias("transaction_date"),
        raw["DESCRIPTION"].alias("description"),
    )
    return F.when(raw.isNotNull(), image)


def cdc_decode(log: DataFrame, topic: str | None = LEDGER_TOPIC) -> DataFrame:
    """Typed change rows with before and after images; tombstones give no row."""
    if topic is not None:
        log = log.filter(F.col("topic") == F.lit(topic))
    env = log.filter(F.col("value").isNotNull()).select(
        "partition", "offset", _envelope(F.col("value")).alias("env")
    )
    typed = env.filter(F.col("env.op").isin(CHANGE_OPS)).select(
        "partition", "offset",
        F.col("env.op").alias("op"),
        F.col("env.source.scn").try_cast("decimal(38,0)").cast("bigint").alias("scn"),
        F.timestamp_millis(F.col("env.ts_ms").try_cast("bigint")).alias("change_ts"),
        _typed_image(F.col("env.before")).alias("before"),
        _typed_image(F.col("env.after")).alias("after"),
    )
    return typed.select(
        "partition", "offset",
        F.coalesce(F.col("after.id"), F.col("before.id")).alias("id"),
        "op", "scn", "change_ts", "before", "after",
    )


def cdc_route(log: DataFrame, include: list[str], prefix: str) -> DataFrame:
    """Keep change records of the listed ``schema.table`` names and name their topic."""
    env = log.filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", _envelope(F.col("value")).alias("env")
    )
    schema, table = F.col("env.source.schema"), F.col("env.source.table")
    return env.filter(F.concat_ws(".", schema, table).isin(include)).select(
        "topic", "partition", "offset",
        schema.alias("source_schema"), table.alias("source_table"),
        F.concat_ws(".", F.lit(prefix), schema, table).alias("routed_topic"),
    )


def cdc_snapshot(rows: DataFrame, snapshot_scn: int, snapshot_ts: dt.datetime) -> DataFrame:
    """The table's current rows as snapshot read events, ordered before live changes."""
    return rows.select(
        F.col("id").cast("bigint"),
        F.lit("r").alias("op"),
        F.lit(snapshot_scn).cast("bigint").alias("scn"),
        ts_lit(snapshot_ts).alias("change_ts"),
        F.lit(None).cast(IMAGE_TYPE).alias("before"),
        F.struct(*[F.col(c) for c in LEDGER_COLUMNS]).cast(IMAGE_TYPE).alias("after"),
    )


def cdc_tombstones(changes: DataFrame) -> DataFrame:
    """The change log as published: each delete is followed by a tombstone (seq 1)."""
    seqs = F.when(F.col("op") == F.lit("d"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return changes.select("partition", "offset", "id", "op", "scn", F.explode(seqs).alias("seq")).select(
        "partition", "offset", F.col("seq").cast("int"), "id",
        F.when(F.col("seq") == 0, F.col("op")).alias("op"),
        "scn",
        (F.col("seq") == 0).alias("has_value"),
    )


def cdc_row_images(changes: DataFrame) -> DataFrame:
    """Updates with both images and the sorted names of the columns that changed."""
    compared = ["account_id", "amount", "transaction_type", "transaction_date", "description"]
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in compared
    ])))
    return changes.filter(F.col("op") == F.lit("u")).select(
        "partition", "offset", "id", "before", "after", changed.alias("changed_columns")
    )


def cdc_apply(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The current table: per id the event with the highest (scn, partition, offset),
    its after image unless it is a delete.

    Older redeliveries never override newer events, so a replayed insert does
    not revive a deleted row.  ``max_by`` aggregates partially before the
    shuffle, so an id with many changes stays cheap.
    """
    events = snapshot.select(
        "id", "op", "scn", F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"), "after"
    ).unionByName(changes.select("id", "op", "scn", "partition", "offset", "after"))
    latest = events.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("op", "after"), F.struct("scn", "partition", "offset")).alias("last")
    )
    return latest.filter(F.col("last.op") != F.lit("d")).select(
        "id", *[F.col(f"last.after.{c}").alias(c) for c in LEDGER_COLUMNS[1:]]
    )


def ledger_account_totals(table: DataFrame) -> DataFrame:
    """Rows, net amount and withdrawals per account (a NULL account is its own group)."""
    return table.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.sum("amount").cast("decimal(25,2)").alias("net_amount"),
        F.count_if(F.col("transaction_type") == F.lit("WITHDRAWAL")).alias("withdrawals"),
    )


def ledger_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version that each ledger row has had, with the time from which and up to which it was valid.

    Events are ordered by scn, whatever their arrival, and redelivered ones count once.  A delete ends a version
    and starts none; a row inserted again continues its numbering.
    """
    columns = ["id", "op", "scn", "change_ts", "after"]
    events = snapshot.select(columns).unionByName(changes.select(columns)).where("id is not null").dropDuplicates(["id", "scn"])
    in_order = Window.partitionBy("id").orderBy("scn")
    numbered = events.select(
        "*", F.count_if(F.col("op") != "d").over(in_order).cast("int").alias("version"), F.lead("change_ts").over(in_order).alias("valid_to"),
        F.lead("op").over(in_order).isNull().alias("is_current"))
    return numbered.where(F.col("op") != "d").select(
        "id", "version", *[F.col(f"after.{c}").alias(c) for c in LEDGER_COLUMNS[1:]], F.col("change_ts").alias("valid_from"), "valid_to", "is_current")
