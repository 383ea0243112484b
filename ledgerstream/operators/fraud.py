"""Card fraud rules: ATM velocity, authorisation risk scoring and a learned risk score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions.timebuckets import BUCKET_COL, bucketed, owners
from ledgerstream.operators.feeds import atm_withdrawals, cards

MICROS = 1_000_000
DAY_US = 86_400 * MICROS


def velocity_input(card_feed: DataFrame) -> DataFrame:
    """ATM withdrawals, approved or not, each once, with ``_t`` in microseconds."""
    return atm_withdrawals(card_feed, approved_only=False).select(
        "auth_id", "customer_id", "event_ts", "terminal_country", F.unix_micros("event_ts").alias("_t"),
    )


def velocity_scored(rows: DataFrame, n: int = 3, countries: int = 2, within_s: int = 60) -> DataFrame:
    """Every withdrawal with its trailing-window ``withdrawals``, ``countries`` and ``fires``.

    The window runs over (customer, day bucket) partitions with the preceding
    ``within`` seconds copied in, so a busy customer is split by day.
    """
    lookback = within_s * MICROS
    parts = bucketed(rows, "_t", lookback, 0, max(DAY_US, lookback))
    frame = Window.partitionBy("customer_id", BUCKET_COL).orderBy("_t").rangeBetween(-lookback, 0)
    scored = parts.withColumn("withdrawals", F.count(F.lit(1)).over(frame)).withColumn(
        "countries", F.size(F.collect_set("terminal_country").over(frame)).cast("bigint")
    )
    return owners(scored).withColumn(
        "fires", (F.col("withdrawals") >= n) & (F.col("countries") >= countries)
    ).select("auth_id", "customer_id", "event_ts", "_t", "withdrawals", "countries", "fires")


def fraud_velocity(card_feed: DataFrame, n: int = 3, countries: int = 2, within_s: int = 60) -> DataFrame:
    """ATM withdrawals whose trailing window ``[t - within, t]`` (inclusive, same
    customer, equal times included) holds at least ``n`` withdrawals in at
    least ``countries`` distinct non-NULL countries.  Approved or not.
    """
    return velocity_scored(velocity_input(card_feed), n, countries, within_s).filter("fires").select(
        "auth_id", "customer_id", "event_ts", "withdrawals", "countries"
    )


def authorization_input(card_feed: DataFrame) -> DataFrame:
    """Authorisations, each once, with ``_t`` in microseconds."""
    return cards(card_feed).select(
        "auth_id", "customer_id", "event_ts", "amount", "terminal_country", F.unix_micros("event_ts").alias("_t")
    )


def authorization_scored(
    rows: DataFrame,
    holders: DataFrame,
    large_amount: float = 1000.0,
    recent_s: int = 600,
    recent_count: int = 5,
    decline_at: int = 60,
) -> DataFrame:
    """Every authorisation with ``risk_score`` and ``decision`` (``fires`` is always true)."""
    lookback = recent_s * MICROS
    parts = bucketed(rows, "_t", lookback, 0, max(DAY_US, lookback))
    frame = Window.partitionBy("customer_id", BUCKET_COL).orderBy("_t").rangeBetween(-lookback, 0)
    counted = owners(parts.withColumn("_recent", F.count(F.lit(1)).over(frame) - 1))
    home = holders.select("customer_id", "home_country").dropDuplicates(["customer_id"])
    joined = counted.join(home, "customer_id", "left")
    score = (
        F.when(F.col("amount") >= F.lit(large_amount), 40).otherwise(0)
        + F.when(
            F.col("terminal_country").isNotNull() & F.col("home_country").isNotNull()
            & (F.col("terminal_country") != F.col("home_country")), 30
        ).otherwise(0)
        + F.when(F.col("_recent") >= recent_count, 30).otherwise(0)
    ).cast("int")
    return joined.select("auth_id", "customer_id", "event_ts", "_t", score.alias("risk_score")).withColumn(
        "decision", F.when(F.col("risk_score") >= decline_at, F.lit("DECLINE")).otherwise(F.lit("APPROVE"))
    ).withColumn("fires", F.lit(True))


def card_authorization(
    card_feed: DataFrame,
    holders: DataFrame,
    large_amount: float = 1000.0,
    recent_s: int = 600,
    recent_count: int = 5,
    decline_at: int = 60,
) -> DataFrame:
    """Risk score and decision per authorisation (any terminal type or response code).

    40 points for an amount of at least ``large_amount``, 30 for a terminal
    country other than the holder's home country, 30 for at least
    ``recent_count`` other authorisations of the customer in the preceding
    ``recent_s`` seconds (inclusive); ``decline_at`` points or more declines.
    """
    return authorization_scored(
        authorization_input(card_feed), holders, large_amount, recent_s, recent_count, decline_at
    ).select("auth_id", "customer_id", "event_ts", "risk_score", "decision")
