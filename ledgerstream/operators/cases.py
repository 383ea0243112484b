"""Case files for suspicious-transaction reports: the path of the money and the postings that prove each alert."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstream.functions.timebuckets import BUCKET_COL, bucketed, owners
from ledgerstream.operators import aml
from ledgerstream.operators.feeds import postings
from ledgerstream.session import checkpointed

CASE_COLUMNS = ["customer_id", "display_name", "rules", "alerts", "first_alert_ts", "last_alert_ts", "ring_id", "ring_size",
                "reached_customers", "evidence"]


def _useful(paths: DataFrame) -> DataFrame:
    """Paths that some continuation may need: each later arrival only if its ``path`` comes before all earlier ones.

    Days are thinned out on their own first, so that a busy customer is not one task's work.
    """
    for keys in (["source", "node", F.to_date("arrived")], ["source", "node"]):
        earlier = Window.partitionBy(*keys).orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
        paths = paths.withColumn("_first", F.min("path").over(earlier)).where("_first IS NULL OR path < _first").drop("_first")
    return paths


def funds_trace_amounts(core_feed: DataFrame, mules: DataFrame, max_hops: int = 3) -> DataFrame:
    """The earliest path of 1..``max_hops`` transfers from each flagged customer to everyone reached, and its amount.

    Each transfer is later than the one before.  Of paths that end at the same time the shortest counts, then the
    one whose list of ``txn_ref`` comes first.  ``amount`` is the path's smallest transfer: no more can have come
    the whole way.
    """
    transfers = checkpointed(postings(core_feed.where("txn_code = 'TRANSFER_OUT' AND counterparty_id IS NOT NULL")).select(
        F.col("customer_id").alias("payer"), F.col("counterparty_id").alias("payee"), "booked_at", "txn_ref", "amount"))
    starts = mules.groupBy(F.col("customer_id").alias("source")).agg(F.min("week_start").cast("timestamp").alias("start_at"))
    steps = transfers.join(starts, (F.col("payer") == F.col("source")) & (F.col("booked_at") >= F.col("start_at"))).select(
        "source", F.col("payee").alias("node"), F.col("booked_at").alias("arrived"), F.array("txn_ref").alias("path"), "amount")
    found = None
    for hop in range(1, max_hops + 1):
        best = steps.groupBy("source", "node", "arrived").agg(F.min(F.struct("path", "amount")).alias("best"))
        paths = checkpointed(_useful(best.select("source", "node", "arrived", "best.*")))
        ends = paths.withColumn("hops", F.lit(hop))
        found = ends if found is None else found.unionByName(ends)
        steps = paths.withColumnRenamed("amount", "_least").join(
            transfers, (F.col("node") == F.col("payer")) & (F.col("booked_at") > F.col("arrived"))).select(
            "source", F.col("payee").alias("node"), F.col("booked_at").alias("arrived"),
            F.concat("path", F.array("txn_ref")).alias("path"), F.least("_least", "amount").alias("amount"))
    earliest = found.where("node <> source").groupBy("source", "node").agg(
        F.min(F.struct("arrived", "hops", "path", "amount")).alias("best"))
    return earliest.select(
        F.col("source").alias("source_customer"), F.col("node").alias("reached_customer"), F.col("best.arrived").alias("reached_at"),
        F.col("best.hops").cast("int").alias("hops"), F.col("best.amount").cast("decimal(18,2)").alias("amount"), F.col("best.path").alias("path"))


def alert_evidence(core_feed: DataFrame, mules: DataFrame, within_structuring_h: int = 72, within_rapid_h: int = 24) -> DataFrame:
    """``customer_id, txn_ref`` of every posting that an alert of the three rules counted, perhaps repeated.

    A posting counts if its own neighbourhood in time holds an alert, so one window per rule finds it, without
    joining alerts to postings.
    """
    ahead = within_structuring_h * aml.HOUR_US
    deposits = bucketed(aml.structuring_scored(aml.structuring_input(core_feed), within_h=within_structuring_h), "_t", 0, ahead, 2 * ahead)
    following = Window.partitionBy("customer_id", BUCKET_COL).orderBy("_t").rangeBetween(0, ahead)
    structured = owners(deposits.withColumn("_proves", F.max("fires").over(following))).where("_proves")

    back = within_rapid_h * aml.HOUR_US
    flows = aml.rapid_input(core_feed)
    inflows = aml.rapid_scored(flows, within_h=within_rapid_h).where("fires").select("txn_ref", "customer_id", "_t", F.lit(True).alias("fires"))
    outflows = flows.where("_out").select("txn_ref", "customer_id", "_t", F.lit(False).alias("fires"))
    preceding = Window.partitionBy("customer_id", BUCKET_COL).orderBy("_t").rangeBetween(-back, -1)
    moved = owners(bucketed(inflows.unionByName(outflows), "_t", back, 0, 2 * back).withColumn(
        "_proves", F.col("fires") | F.coalesce(F.max("fires").over(preceding), F.lit(False)))).where("_proves")

    weekly = core_feed.where(F.col("txn_code").isin("TRANSFER_IN", *aml.OUTFLOW_CODES)).withColumn(
        "week_start", F.to_date(F.date_trunc("week", "booked_at")))
    passed_on = weekly.join(mules.select("customer_id", "week_start"), ["customer_id", "week_start"], "left_semi")
    return structured.select("customer_id", "txn_ref").unionByName(moved.select("customer_id", "txn_ref")).unionByName(
        passed_on.select("customer_id", "txn_ref"))


def str_case_files(alerts: DataFrame, evidence: DataFrame, rings: DataFrame, traced: DataFrame, holders: DataFrame) -> DataFrame:
    """One case per alerted customer: the alerts, the transfer ring, how many customers the money reached, and the evidence."""
    summary = alerts.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("rule")).alias("rules"), F.count("*").alias("alerts"),
        F.min("alert_ts").alias("first_alert_ts"), F.max("alert_ts").alias("last_alert_ts"))
    reached = traced.groupBy(F.col("source_customer").alias("customer_id")).agg(F.count("*").alias("reached_customers"))
    proofs = evidence.groupBy("customer_id").agg(F.array_sort(F.collect_set("txn_ref")).alias("evidence"))
    return (summary.join(holders.select("customer_id", "display_name"), "customer_id", "left").join(rings, "customer_id", "left")
            .join(reached, "customer_id", "left").join(proofs, "customer_id", "left")
            .withColumn("reached_customers", F.coalesce("reached_customers", F.lit(0))).select(*CASE_COLUMNS))


def filed_cases(spark: SparkSession, path: str) -> DataFrame | None:
    """Each customer's case as filed last, or None before the first filing."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return table.groupBy("customer_id").agg(F.max_by(F.struct(*CASE_COLUMNS), "filed_at").alias("case")).select("case.*")


def file_cases(cases: DataFrame, path: str, filed_at: dt.datetime | None = None) -> None:
    """Add the cases that are new or differ from the ones filed last; filing the same cases again adds nothing.

    Earlier versions of a case stay in the table for auditors.
    """
    filed = filed_cases(cases.sparkSession, path)
    if filed is not None:
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in CASE_COLUMNS[1:]]
        on = F.col("new.customer_id") == F.col("old.customer_id")
        for condition in same:
            on = on & condition
        cases = cases.alias("new").join(filed.alias("old"), on, "left_anti")
    stamp = F.current_timestamp() if filed_at is None else F.lit(filed_at).cast("timestamp")
    cases.withColumn("filed_at", stamp).write.mode("append").parquet(path)
