"""Bank channel feeds: card authorisations, core-banking postings, app events.

Feeds redeliver records as exact copies, so every rule first keeps one row
per record id (``auth_id``, ``txn_ref``, ``session_event_id``).  That is one
shuffle on a uniformly distributed id, after which grouping by merchant or
customer aggregates partially on the map side, so hot merchants stay cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPROVED = "00"
SALE_TERMINALS = ["POS", "ECOM"]
ATM = "ATM"

FEED_IDS = {"card": "auth_id", "core": "txn_ref", "app": "session_event_id"}


def once(feed: DataFrame, id_col: str) -> DataFrame:
    """One row per record id (redeliveries are exact copies)."""
    return feed.dropDuplicates([id_col])


def cards(card_feed: DataFrame) -> DataFrame:
    return once(card_feed, "auth_id")


def postings(core_feed: DataFrame) -> DataFrame:
    return once(core_feed, "txn_ref")


def app_events(app_feed: DataFrame) -> DataFrame:
    return once(app_feed, "session_event_id")


def action_code(col: str | Column) -> Column:
    """App actions compare trimmed of spaces and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def merchant_sales(card_feed: DataFrame) -> DataFrame:
    """Approved POS and ECOM authorisations with a merchant, each once."""
    return cards(
        card_feed.filter(
            (F.col("response_code") == F.lit(APPROVED))
            & F.col("terminal_type").isin(SALE_TERMINALS)
            & F.col("merchant_id").isNotNull()
        )
    )


def atm_withdrawals(card_feed: DataFrame, approved_only: bool) -> DataFrame:
    rows = card_feed.filter(F.col("terminal_type") == F.lit(ATM))
    if approved_only:
        rows = rows.filter(F.col("response_code") == F.lit(APPROVED))
    return cards(rows)


def channel_union(card_feed: DataFrame, core_feed: DataFrame, app_feed: DataFrame) -> DataFrame:
    """One channel-tagged event stream; each (source, event_id) once."""
    return channel_rows(cards(card_feed), postings(core_feed), app_events(app_feed))


def channel_rows(card_feed: DataFrame, core_feed: DataFrame, app_feed: DataFrame) -> DataFrame:
    """The rows of the three feeds, batch or stream, with common columns."""
    card = card_feed.select(
        F.lit("CARD").alias("source"), F.col("auth_id").alias("event_id"), "customer_id", "event_ts",
        F.col("terminal_type").alias("kind"), F.lit("DR").alias("direction"), "amount", "merchant_id",
        F.col("terminal_country").alias("country"),
    )
    core = core_feed.select(
        F.lit("CORE").alias("source"), F.col("txn_ref").alias("event_id"), "customer_id",
        F.col("booked_at").alias("event_ts"), F.col("txn_code").alias("kind"), "direction", "amount",
        F.lit(None).cast("string").alias("merchant_id"), F.col("branch_country").alias("country"),
    )
    app = app_feed.select(
        F.lit("APP").alias("source"), F.col("session_event_id").alias("event_id"), "customer_id", "event_ts",
        action_code("action").alias("kind"),
        F.when(F.col("amount").isNotNull(), F.lit("DR")).alias("direction"), "amount", "merchant_id",
        F.lit(None).cast("string").alias("country"),
    )
    return card.unionByName(core).unionByName(app).select(
        "source", "event_id", F.col("customer_id").cast("bigint"), "event_ts", "kind", "direction",
        F.col("amount").cast("decimal(18,2)"), "merchant_id", "country",
    )
