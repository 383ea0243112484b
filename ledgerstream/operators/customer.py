"""Customer views: the 360 profile, next best offer and digital engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.operators.feeds import APPROVED, ATM, SALE_TERMINALS, action_code, app_events, cards, postings

# Engagement weights per app action, and tiers as (lowest score, tier), best first.
ENGAGEMENT_WEIGHTS = {"APP_OPEN": 1, "BILL_PAY": 3, "QR_PAY": 2, "TRANSFER": 2}
ENGAGEMENT_TIERS = [(200, "PREMIUM"), (50, "LOYALTY"), (10, "FEE_WAIVER")]


def customer_360(holders: DataFrame, card_feed: DataFrame, core_feed: DataFrame, app_feed: DataFrame,
                 large_card: float = 1000.0, large_core: float = 10000.0) -> DataFrame:
    """One profile row per account holder: activity totals across channels, last
    event, large-payment and abroad flags.  Each feed is aggregated per
    customer first, so the joins see one row per customer and feed."""
    people = holders.select("customer_id", "home_country", "segment").dropDuplicates(["customer_id"])
    approved = F.col("response_code") == F.lit(APPROVED)
    sale = approved & F.col("terminal_type").isin(SALE_TERMINALS)
    card = cards(card_feed)
    card_agg = card.groupBy("customer_id").agg(
        F.count_if(sale).alias("card_txns"),
        F.sum(F.when(sale, F.col("amount"))).alias("card_spend"),
        F.count_if(approved & (F.col("terminal_type") == F.lit(ATM))).alias("atm_withdrawals"),
        F.max("event_ts").alias("card_last"),
        F.bool_or(approved & (F.col("amount") >= F.lit(large_card))).alias("card_large"),
    )
    # a customer uses at most a few hundred countries: compare distinct pairs, not every row
    countries = card.filter(F.col("terminal_country").isNotNull()).groupBy("customer_id", "terminal_country").agg(
        F.count(F.lit(1)).alias("_n")
    )
    abroad = countries.join(people.select("customer_id", "home_country"), "customer_id").groupBy("customer_id").agg(
        F.bool_or(F.col("terminal_country") != F.col("home_country")).alias("abroad")
    )
    core_agg = postings(core_feed).groupBy("customer_id").agg(
        F.sum(F.when(F.col("direction") == F.lit("CR"), F.col("amount"))).alias("credits"),
        F.sum(F.when(F.col("direction") == F.lit("DR"), F.col("amount"))).alias("debits"),
        F.max("booked_at").alias("core_last"),
        F.bool_or((F.col("direction") == F.lit("DR")) & (F.col("amount") >= F.lit(large_core))).alias("core_large"),
    )
    app_agg = app_events(app_feed).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("app_events"), F.max("event_ts").alias("app_last")
    )
    joined = (
        people.join(card_agg, "customer_id", "left").join(abroad, "customer_id", "left")
        .join(core_agg, "customer_id", "left").join(app_agg, "customer_id", "left")
    )
    zero = F.lit(0)
    return joined.select(
        "customer_id", "home_country", "segment",
        F.coalesce("card_txns", zero).cast("bigint").alias("card_txns"),
        F.coalesce("card_spend", zero).cast("decimal(28,2)").alias("card_spend"),
        F.coalesce("atm_withdrawals", zero).cast("bigint").alias("atm_withdrawals"),
        F.coalesce("credits", zero).cast("decimal(28,2)").alias("credits"),
        F.coalesce("debits", zero).cast("decimal(28,2)").alias("debits"),
        F.coalesce("app_events", zero).cast("bigint").alias("app_events"),
        F.greatest("card_last", "core_last", "app_last").alias("last_event_ts"),
        (F.coalesce("card_large", F.lit(False)) | F.coalesce("core_large", F.lit(False))).alias("large_payment"),
        F.coalesce("abroad", F.lit(False)).alias("abroad"),
    )


def next_best_offer(rules: DataFrame, card_feed: DataFrame, core_feed: DataFrame, app_feed: DataFrame) -> DataFrame:
    """Each customer's best triggered offer: smallest priority, then smallest rule id.

    The rule table is a small configuration table (a few dozen rows), so it is
    broadcast to the event scan.  Triggers are counted per (customer, rule)
    before the best rule is picked, so no customer's events meet in one group.
    """
    events = (
        cards(card_feed.filter(F.col("response_code") == F.lit(APPROVED))).select(
            "customer_id", F.lit("CARD").alias("channel"), F.col("mcc").alias("code"), "amount",
            F.col("event_ts").alias("at"))
        .unionByName(postings(core_feed).select(
            "customer_id", F.lit("CORE").alias("channel"), F.col("txn_code").alias("code"), "amount",
            F.col("booked_at").alias("at")))
        .unionByName(app_events(app_feed).select(
            "customer_id", F.lit("APP").alias("channel"), action_code("action").alias("code"), "amount",
            F.col("event_ts").alias("at")))
    )
    active = F.broadcast(
        rules.filter(F.col("active")).select("rule_id", "channel", F.col("trigger_code").alias("code"),
                                             "min_amount", "offer_code", "priority")
    )
    hits = events.join(active, ["channel", "code"]).filter(
        F.coalesce(F.col("amount"), F.lit(0)) >= F.col("min_amount")
    )
    per_rule = hits.groupBy("customer_id", "rule_id", "offer_code", "priority").agg(
        F.count(F.lit(1)).alias("trigger_events"), F.min("at").alias("first_triggered_at")
    )
    best = per_rule.groupBy("customer_id").agg(
        F.min_by(F.struct("rule_id", "offer_code", "trigger_events", "first_triggered_at"),
                 F.struct("priority", "rule_id")).alias("b")
    )
    return best.select(
        "customer_id", F.col("b.rule_id").cast("int").alias("rule_id"), F.col("b.offer_code").alias("offer_code"),
        F.col("b.trigger_events").cast("bigint").alias("trigger_events"),
        F.col("b.first_triggered_at").alias("first_triggered_at"),
    )


def engagement_score(app_feed: DataFrame, holders: DataFrame) -> DataFrame:
    """Weighted app activity per customer (holders and app users) with a tier."""
    code = action_code("action")
    counts = app_events(app_feed).groupBy("customer_id").agg(*[
        F.count_if(code == F.lit(a)).alias(a) for a in ENGAGEMENT_WEIGHTS
    ])
    people = holders.select("customer_id").dropDuplicates(["customer_id"])
    joined = people.join(counts, "customer_id", "full")
    cols = {a: F.coalesce(F.col(a), F.lit(0)).cast("bigint") for a in ENGAGEMENT_WEIGHTS}
    score = sum((F.lit(w) * cols[a] for a, w in ENGAGEMENT_WEIGHTS.items()), F.lit(0)).cast("bigint")
    tier = F.lit("NONE")
    for floor, name in reversed(ENGAGEMENT_TIERS):
        tier = F.when(F.col("score") >= floor, F.lit(name)).otherwise(tier)
    return joined.select(
        "customer_id",
        cols["APP_OPEN"].alias("app_opens"), cols["BILL_PAY"].alias("bill_pays"),
        cols["QR_PAY"].alias("qr_pays"), cols["TRANSFER"].alias("transfers"), score.alias("score"),
    ).withColumn("tier", tier)
