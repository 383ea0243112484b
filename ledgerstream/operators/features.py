"""Daily customer features that hold only what was known at each day's end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.operators.feeds import APPROVED, ATM, SALE_TERMINALS, action_code, app_events, cards, postings

MEASURES = {"card_txns": "long", "card_spend": "decimal(28,2)", "merchants": "long", "cash_out": "decimal(28,2)",
            "inflow": "decimal(28,2)", "outflow": "decimal(28,2)", "app_opens": "long"}


def _measured(rows: DataFrame, happened: str, arrived: str, **measures) -> DataFrame:
    """One row per record with all measures, 0 unless given; merchants are counted apart."""
    values = [F.coalesce(measures.get(name, F.lit(0)), F.lit(0)).cast(kind).alias(name) for name, kind in MEASURES.items()]
    return rows.select("customer_id", F.to_date(happened).alias("happened"), F.to_date(arrived).alias("arrived"), *values)


def _changes(rows: DataFrame, keys: list[str], measures: list[str], first_day: dt.date, days: int) -> DataFrame:
    """What enters and leaves the sums each day: a record enters when it has happened and arrived, and leaves after ``days`` days."""
    enters, leaves = F.greatest("happened", "arrived", F.lit(first_day)), F.greatest(F.date_add("happened", days), F.lit(first_day))
    turns = F.explode(F.array(F.struct(enters.alias("day"), F.lit(1).alias("sign")), F.struct(leaves.alias("day"), F.lit(-1).alias("sign"))))
    moves = rows.where(F.col("arrived") < F.date_add("happened", days)).select(*keys, *measures, turns.alias("turn"))
    return moves.groupBy(*keys, F.col("turn.day").alias("day")).agg(
        *[F.sum(F.when(F.col("turn.sign") > 0, F.col(m)).otherwise(-F.col(m))).cast(MEASURES.get(m, "long")).alias(m) for m in measures])


def customer_features(holders: DataFrame, card_feed: DataFrame, core_feed: DataFrame, app_feed: DataFrame,
                      first_day: dt.date, last_day: dt.date, days: int = 30) -> DataFrame:
    """Counts and sums of the last ``days`` days per account holder and day, quiet days included.

    A late record counts from the day it arrives, so a day's row never changes afterwards.  Each record is
    turned into one change where it enters and one where it leaves, and running sums over the days give the rest: no
    record is copied for every day it counts.
    """
    card = cards(card_feed.where(F.col("response_code") == APPROVED))
    sale, amount = F.col("terminal_type").isin(SALE_TERMINALS), F.col("amount")
    records = _measured(card, "event_ts", "received_at", card_txns=sale.cast("int"), card_spend=F.when(sale, amount),
                        cash_out=F.when(F.col("terminal_type") == ATM, amount))
    records = records.unionByName(_measured(
        postings(core_feed), "booked_at", "posted_at", cash_out=F.when(F.col("txn_code") == "CASH_WITHDRAWAL", amount),
        inflow=F.when(F.col("direction") == "CR", amount), outflow=F.when(F.col("direction") == "DR", amount)))
    records = records.unionByName(_measured(app_events(app_feed).where(action_code("action") == "APP_OPEN"), "event_ts", "received_at", app_opens=F.lit(1)))

    visits = card.where(sale & F.col("merchant_id").isNotNull()).select(
        "customer_id", "merchant_id", F.to_date("event_ts").alias("happened"), F.to_date("received_at").alias("arrived"), F.lit(1).alias("visits"))
    in_order = Window.partitionBy("customer_id", "merchant_id").orderBy("day")
    active = _changes(visits, ["customer_id", "merchant_id"], ["visits"], first_day, days).withColumn(
        "active", (F.sum("visits").over(in_order) > 0).cast("int"))
    merchants = active.withColumn("merchants", F.col("active") - F.lag("active", 1, 0).over(in_order)).groupBy("customer_id", "day").agg(
        F.sum("merchants").alias("merchants"))

    summed = [m for m in MEASURES if m != "merchants"]
    changes = _changes(records, ["customer_id"], summed, first_day, days).join(merchants, ["customer_id", "day"], "full")
    calendar = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    grid = holders.select("customer_id").distinct().select("customer_id", calendar)
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(changes, ["customer_id", "day"], "left").select(
        "customer_id", "day", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast(kind).alias(m) for m, kind in MEASURES.items()])
