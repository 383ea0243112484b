"""Decode, validate and encode payment messages.

A payment message is a UTF-8 JSON object
``{txn_id, merchant_id, account_id, amount, currency, event_time}`` in a log
with broker record columns (``topic, partition, offset, key, value, ...``).
Producers are loose: numbers may arrive quoted, event times may carry a
fraction, and some records are not JSON at all.  Decoding keeps every record
it can use and classifies the rest with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import payload as P

PAYMENT_TOPIC = "payments.txns"

# Reasons a record is rejected, in the order they are tested.
REJECT_REASONS = [
    "null_value",
    "bad_utf8",
    "bad_json",
    "missing_merchant",
    "missing_amount",
    "bad_amount",
    "missing_event_time",
    "bad_event_time",
]


def parsed_records(log: DataFrame, topic: str | None = PAYMENT_TOPIC) -> DataFrame:
    """Every record of ``topic`` with its parsed fields and a ``reject_reason``.

    Columns: the record columns renamed to ``partition_id``, plus ``txn_id,
    merchant_id, account_id, amount DECIMAL(18,2), currency, event_time
    TIMESTAMP, reject_reason`` (NULL when the record is valid).
    """
    if topic is not None:
        log = log.filter(F.col("topic") == F.lit(topic))
    text = P.utf8_text(F.col("value"))
    base = log.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset"),
        F.col("key"),
        F.col("value"),
        F.col("timestamp"),
        F.is_valid_utf8(text).alias("_utf8"),
        F.when(F.is_valid_utf8(text), P.parse_object(text)).alias("_doc"),
    )
    doc = F.col("_doc")
    merchant = P.field(doc, "merchant_id")
    amount = P.field(doc, "amount")
    event_time = P.field(doc, "event_time")
    typed = base.select(
        "topic", "partition_id", "offset", "key", "value", "timestamp", "_utf8",
        P.is_object(P.utf8_text(F.col("value")), doc).alias("_is_object"),
        P.kind(merchant).alias("_m_kind"),
        P.as_text(merchant).alias("_merchant"),
        P.kind(amount).alias("_a_kind"),
        amount.alias("_amount"),
        P.kind(event_time).alias("_e_kind"),
        event_time.alias("_event_time"),
        P.string_field(doc, "txn_id").alias("txn_id"),
        P.string_field(doc, "account_id").alias("account_id"),
        P.string_field(doc, "currency").alias("currency"),
    )
    amount_value = P.decimal_number(F.col("_amount"), F.col("_a_kind")).try_cast("decimal(18,2)")
    seconds = P.epoch_seconds(F.col("_event_time"), F.col("_e_kind"))
    valued = typed.select(
        "*", amount_value.alias("amount"), F.timestamp_seconds(seconds).alias("event_time")
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("bad_utf8"))
        .when(~F.col("_is_object"), F.lit("bad_json"))
        .when(F.coalesce(F.col("_m_kind") != F.lit("STRING"), F.lit(True)), F.lit("missing_merchant"))
        .when(P.is_missing(F.col("_a_kind")), F.lit("missing_amount"))
        .when(F.col("amount").isNull(), F.lit("bad_amount"))
        .when(P.is_missing(F.col("_e_kind")), F.lit("missing_event_time"))
        .when(F.col("event_time").isNull(), F.lit("bad_event_time"))
    )
    return valued.select(
        "topic", "partition_id", "offset", "key", "value", "timestamp",
        "txn_id",
        F.when(F.col("_m_kind") == F.lit("STRING"), F.col("_merchant")).alias("merchant_id"),
        "account_id", "amount", "currency", "event_time",
        reason.alias("reject_reason"),
    )


def keep_valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``parsed_records`` that are valid, with ``columns``.

    Selection is a zero-or-one-row ``explode`` rather than a ``filter``: the
    optimizer would push a filter below the parsing projection and evaluate
    the JSON parse once per field the predicate tests.
    """
    kept = F.when(F.col("reject_reason").isNull(), F.array(F.struct(*[F.col(c) for c in columns])))
    return parsed.select(F.explode(kept).alias("_row")).select("_row.*")


DECODED_COLUMNS = ["partition_id", "offset", "txn_id", "merchant_id", "account_id", "amount", "currency", "event_time"]


def txn_decode(log: DataFrame, topic: str | None = PAYMENT_TOPIC) -> DataFrame:
    """Typed transactions, one per valid record; nothing is deduplicated.

    ``merchant_id`` is kept exactly as sent, ``amount`` is rounded half away
    from zero to cents, ``event_time`` drops any fraction of a second.
    """
    return keep_valid(parsed_records(log, topic), DECODED_COLUMNS).withColumn(
        "partition_id", F.col("partition_id").cast("int")
    )


def valid_records(log: DataFrame, topic: str | None = PAYMENT_TOPIC) -> DataFrame:
    """One row per record: ``partition_id, offset, reject_reason`` (NULL when valid)."""
    return parsed_records(log, topic).select(
        F.col("partition_id").cast("int"), "offset", "reject_reason"
    )


def rejected_records(log: DataFrame, topic: str | None = PAYMENT_TOPIC) -> DataFrame:
    """Quarantine rows: the raw record and why it was rejected."""
    return keep_rejected(parsed_records(log, topic))


def keep_rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows from ``parsed_records`` output (same selection idiom as ``keep_valid``)."""
    kept = F.when(
        F.col("reject_reason").isNotNull(),
        F.array(F.struct("topic", "partition_id", "offset", "key", "value", "timestamp", "reject_reason")),
    )
    return parsed.select(F.explode(kept).alias("_row")).select("_row.*")


def txn_encode(txns: DataFrame) -> DataFrame:
    """UTF-8 JSON message values for decoded transactions.

    Keys are exactly ``txn_id, merchant_id, account_id, amount, currency,
    event_time``; the amount is a JSON number, the event time whole epoch
    seconds, and NULL fields are written as JSON null.
    """
    body = F.to_json(
        F.struct(
            F.col("txn_id"), F.col("merchant_id"), F.col("account_id"), F.col("amount"),
            F.col("currency"), F.unix_seconds(F.col("event_time")).alias("event_time"),
        ),
        {"ignoreNullFields": "false"},
    )
    return txns.select("partition_id", "offset", F.encode(body, "UTF-8").alias("value"))
