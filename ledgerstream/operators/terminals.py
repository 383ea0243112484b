"""Card terminals where cards are copied: many cards in minutes, or cards whose charges are disputed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions.timebuckets import BUCKET_COL, bucketed, owners

MICROS = 1_000_000
#: Part of a terminal's day that one task scans; a terminal's reads of minutes are few.
HOUR_US = 3600 * MICROS


def card_velocity_merchant(reads: DataFrame, cards: int = 5, within_s: int = 300) -> DataFrame:
    """Reads of shop terminals whose last ``within_s`` seconds, both ends inclusive, hold at least ``cards`` distinct cards.

    A card is a customer and its last digits; a read counts once however often it was delivered.  A busy
    terminal is split by hour, with the seconds before copied in.
    """
    lookback = within_s * MICROS
    rows = reads.where("merchant_id is not null and terminal_id is not null").select(
        "read_id", "merchant_id", "terminal_id", "read_at", F.struct("customer_id", "card_last4").alias("card"),
        F.unix_micros("read_at").alias("_t")).dropDuplicates(["read_id"])
    window = Window.partitionBy("merchant_id", "terminal_id", BUCKET_COL).orderBy("_t").rangeBetween(-lookback, 0)
    counted = bucketed(rows, "_t", lookback, 0, max(HOUR_US, lookback)).withColumn("cards", F.size(F.collect_set("card").over(window)).cast("long"))
    return owners(counted).where(F.col("cards") >= cards).select("read_id", "merchant_id", "terminal_id", "read_at", "cards")


def compromised_terminals(reads: DataFrame, card_feed: DataFrame, cards: int = 2, days: int = 30, apart_s: int = 3600) -> DataFrame:
    """Terminals that at least ``cards`` cards visited in the ``days`` before their first disputed charge.

    Visits within ``apart_s`` seconds of that charge are left out, as they may be the fraud itself.  Each terminal's
    reads are first reduced to one row per card, so that neither busy terminals nor repeated rows weigh more.
    Cash machines have no merchant and are told apart by their terminal alone.
    """
    card = ["customer_id", "card_last4"]
    frauds = card_feed.where("is_disputed").groupBy(*card).agg(F.min("event_ts").alias("fraud_at"))
    before = F.unix_micros("fraud_at") - F.unix_micros("read_at")
    suspect = F.when(before.between(apart_s * MICROS, days * 24 * HOUR_US), F.col("read_at"))
    visits = reads.where("terminal_id is not null").join(frauds, card, "left").groupBy("merchant_id", "terminal_id", *card).agg(
        F.min(suspect).alias("first"), F.max(suspect).alias("last"))
    return visits.groupBy("merchant_id", "terminal_id").agg(
        F.count("*").alias("cards"), F.count("first").alias("hit_cards"), (F.count("first") / F.count("*")).alias("hit_share"),
        F.min("first").alias("first_read_at"), F.max("last").alias("last_read_at")).where(F.col("hit_cards") >= cards)
