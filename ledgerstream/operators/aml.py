"""Anti-money-laundering rules over core-banking postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions.components import connected_components
from ledgerstream.functions.timebuckets import BUCKET_COL, bucketed, owners
from ledgerstream.operators.feeds import postings
from ledgerstream.session import checkpointed

MICROS = 1_000_000
HOUR_US = 3_600 * MICROS
OUTFLOW_CODES = ["TRANSFER_OUT", "CASH_WITHDRAWAL"]


def structuring_input(core_feed: DataFrame, limit: float = 10000.0) -> DataFrame:
    """Cash deposits (credits) under ``limit``, each once, with ``_t`` in microseconds."""
    return postings(
        core_feed.filter(
            (F.col("txn_code") == F.lit("CASH_DEPOSIT")) & (F.col("direction") == F.lit("CR"))
            & (F.col("amount") < F.lit(limit))
        )
    ).select("txn_ref", "customer_id", "booked_at", "amount", F.unix_micros("booked_at").alias("_t"))


def structuring_scored(rows: DataFrame, limit: float = 10000.0, n: int = 3, within_h: int = 72) -> DataFrame:
    """Every deposit with its trailing-window ``deposits``, ``deposit_total`` and ``fires``."""
    lookback = within_h * HOUR_US
    parts = bucketed(rows, "_t", lookback, 0, 2 * lookback)
    frame = Window.partitionBy("customer_id", BUCKET_COL).orderBy("_t").rangeBetween(-lookback, 0)
    scored = owners(
        parts.withColumn("deposits", F.count(F.lit(1)).over(frame))
        .withColumn("deposit_total", F.sum("amount").over(frame).cast("decimal(28,2)"))
    )
    return scored.withColumn(
        "fires", (F.col("deposits") >= n) & (F.col("deposit_total") >= F.lit(limit))
    ).select("txn_ref", "customer_id", "booked_at", "_t", "deposits", "deposit_total", "fires")


def aml_structuring(core_feed: DataFrame, limit: float = 10000.0, n: int = 3, within_h: int = 72) -> DataFrame:
    """Cash deposits under ``limit`` whose trailing ``within_h``-hour window (inclusive)
    holds at least ``n`` such deposits summing to at least ``limit``."""
    return structuring_scored(structuring_input(core_feed, limit), limit, n, within_h).filter("fires").select(
        "txn_ref", "customer_id", "booked_at", "deposits", "deposit_total"
    )


def rapid_input(core_feed: DataFrame, min_in: float = 500.0) -> DataFrame:
    """Qualifying transfers in and all transfers out / cash withdrawals, each once."""
    return postings(
        core_feed.filter(
            ((F.col("txn_code") == F.lit("TRANSFER_IN")) & (F.col("direction") == F.lit("CR"))
             & (F.col("amount") >= F.lit(min_in)))
            | F.col("txn_code").isin(OUTFLOW_CODES)
        )
    ).select(
        "txn_ref", "customer_id", "booked_at", "amount",
        F.col("txn_code").isin(OUTFLOW_CODES).alias("_out"), F.unix_micros("booked_at").alias("_t"),
    )


def rapid_scored(rows: DataFrame, ratio: float = 0.8, within_h: int = 24) -> DataFrame:
    """Every inflow with ``amount_in``, the following ``amount_out`` and ``fires``.

    Inflows and outflows share one ordered timeline per customer, and a
    forward range frame sums the outflows: no self-join.
    """
    ahead = within_h * HOUR_US
    parts = bucketed(rows, "_t", 0, ahead, 2 * ahead)
    frame = Window.partitionBy("customer_id", BUCKET_COL).orderBy("_t").rangeBetween(1, ahead)
    scored = owners(
        parts.withColumn("amount_out", F.sum(F.when(F.col("_out"), F.col("amount"))).over(frame))
    ).filter(~F.col("_out"))
    out = F.coalesce(F.col("amount_out"), F.lit(0)).cast("decimal(28,2)")
    return scored.select(
        "txn_ref", "customer_id", "booked_at", "_t", F.col("amount").cast("decimal(18,2)").alias("amount_in"),
        out.alias("amount_out"),
    ).withColumn("fires", F.col("amount_out") >= F.lit(ratio).cast("decimal(10,4)") * F.col("amount_in"))


def aml_rapid_movement(core_feed: DataFrame, min_in: float = 500.0, ratio: float = 0.8, within_h: int = 24) -> DataFrame:
    """Transfers in of at least ``min_in`` followed within ``within_h`` hours (after the
    inflow's own instant) by transfers out or cash withdrawals of at least
    ``ratio`` of the amount."""
    return rapid_scored(rapid_input(core_feed, min_in), ratio, within_h).filter("fires").select(
        "txn_ref", "customer_id", "booked_at", "amount_in", "amount_out"
    )


def aml_mule_accounts(core_feed: DataFrame, min_senders: int = 5, ratio: float = 0.8) -> DataFrame:
    """Customer-weeks (Monday start, UTC) with many distinct senders and most money passed on."""
    rows = postings(core_feed.filter(F.col("txn_code").isin(["TRANSFER_IN", *OUTFLOW_CODES])))
    inflow = F.col("txn_code") == F.lit("TRANSFER_IN")
    weekly = rows.groupBy("customer_id", F.to_date(F.date_trunc("week", "booked_at")).alias("week_start")).agg(
        F.count_distinct(F.when(inflow, F.col("counterparty_id"))).alias("senders"),
        F.coalesce(F.sum(F.when(inflow, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("inflow"),
        F.coalesce(F.sum(F.when(~inflow, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("outflow"),
    )
    return weekly.filter(
        (F.col("senders") >= min_senders)
        & (F.col("outflow") >= F.lit(ratio).cast("decimal(10,4)") * F.col("inflow"))
    ).select("customer_id", "week_start", F.col("senders").cast("bigint"), "inflow", "outflow")


def aml_alerts(structuring: DataFrame, rapid: DataFrame, mules: DataFrame) -> DataFrame:
    """One auditable alert table; ``alert_id`` is a hash of rule, customer and subject,
    so replays give the same ids."""
    alerts = (
        structuring.select(F.lit("STRUCTURING").alias("rule"), "customer_id",
                           F.col("txn_ref").alias("subject"), F.col("booked_at").alias("alert_ts"))
        .unionByName(rapid.select(F.lit("RAPID_MOVEMENT").alias("rule"), "customer_id",
                                  F.col("txn_ref").alias("subject"), F.col("booked_at").alias("alert_ts")))
        .unionByName(mules.select(F.lit("MULE_ACCOUNT").alias("rule"), "customer_id",
                                  F.date_format("week_start", "yyyy-MM-dd").alias("subject"),
                                  F.col("week_start").cast("timestamp").alias("alert_ts")))
    )
    return alerts.withColumn(
        "alert_id", F.sha2(F.concat_ws("|", "rule", F.col("customer_id").cast("string"), "subject"), 256)
    )


def transfer_rings(
    core_feed: DataFrame, min_amount: float = 1000.0, min_size: int = 3
) -> DataFrame:
    """Connected groups of at least ``min_size`` customers linked by transfers out of at
    least ``min_amount``; ``ring_id`` is the smallest customer id of the group.

    The feed is read once; each round then joins the links with themselves, which about halves
    the length of chains.
    """
    links = core_feed.filter(
        (F.col("txn_code") == F.lit("TRANSFER_OUT")) & F.col("counterparty_id").isNotNull()
        & (F.col("amount") >= F.lit(min_amount)) & (F.col("customer_id") != F.col("counterparty_id"))
    ).select(F.col("customer_id").alias("a"), F.col("counterparty_id").alias("b"))
    others = connected_components(links).withColumnRenamed("component", "label")
    labels = others.unionByName(others.select(F.col("label").alias("node"), "label").distinct())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_size"))
    return labels.join(sizes, "label").filter(F.col("ring_size") >= min_size).select(
        F.col("node").cast("bigint").alias("customer_id"), F.col("label").cast("bigint").alias("ring_id"),
        F.col("ring_size").cast("bigint"),
    )


def funds_trace(core_feed: DataFrame, mules: DataFrame, max_hops: int = 3) -> DataFrame:
    """Customers reached from flagged mule accounts by chains of 1..``max_hops`` transfers
    out, each hop strictly later than the one before.

    Exact frontier search: for every (source, customer, hop count) only the
    earliest arrival is kept, because any chain continuing from a later
    arrival can also continue from the earliest one.
    """
    # every hop joins the transfers: write them once; who paid whom and when is all that counts
    transfers = checkpointed(
        core_feed.filter((F.col("txn_code") == F.lit("TRANSFER_OUT")) & F.col("counterparty_id").isNotNull())
        .select(F.col("customer_id").alias("from_c"), F.col("counterparty_id").alias("to_c"), "booked_at").distinct()
    )
    starts = mules.groupBy(F.col("customer_id").alias("source")).agg(
        F.min("week_start").cast("timestamp").alias("start_at")
    )
    first = transfers.join(starts, transfers.from_c == starts.source).filter(F.col("booked_at") >= F.col("start_at"))
    frontier = first.groupBy("source", F.col("to_c").alias("node")).agg(F.min("booked_at").alias("arrived"))
    reached = [frontier.withColumn("hops", F.lit(1))]
    for hop in range(2, max_hops + 1):
        step = frontier.join(transfers, frontier.node == transfers.from_c).filter(F.col("booked_at") > F.col("arrived"))
        frontier = step.groupBy("source", F.col("to_c").alias("node")).agg(F.min("booked_at").alias("arrived"))
        reached.append(frontier.withColumn("hops", F.lit(hop)))
    paths = reached[0]
    for extra in reached[1:]:
        paths = paths.unionByName(extra)
    return (
        paths.filter(F.col("node") != F.col("source"))
        .groupBy(F.col("source").alias("source_customer"), F.col("node").alias("reached_customer"))
        .agg(F.min("hops").cast("int").alias("min_hops"), F.min("arrived").alias("first_reached_at"))
    )
