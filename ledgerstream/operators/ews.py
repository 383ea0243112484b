"""Early-warning signals for retail credit risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions.timeutil import ts_lit, utc
from ledgerstream.operators.feeds import atm_withdrawals, postings


def ews_salary_stop(core_feed: DataFrame, as_of: dt.datetime, gap_days: int = 25, min_salaries: int = 2) -> DataFrame:
    """Customers with at least ``min_salaries`` salary credits before ``as_of`` whose
    latest one is more than ``gap_days`` old."""
    end = utc(as_of)
    salaries = postings(core_feed.filter((F.col("txn_code") == F.lit("SALARY")) & (F.col("booked_at") < ts_lit(end))))
    per_customer = salaries.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("salary_credits"), F.max("booked_at").alias("last_salary_at")
    )
    return per_customer.filter(
        (F.col("salary_credits") >= min_salaries)
        & (F.col("last_salary_at") < ts_lit(end - dt.timedelta(days=gap_days)))
    )


def ews_balance_decay(core_feed: DataFrame, holders: DataFrame, as_of: dt.datetime, opening_at: dt.datetime,
                      ratio: float = 0.7, lookback_days: int = 14) -> DataFrame:
    """Holders whose positive balance ``lookback_days`` ago fell below ``ratio`` of it by ``as_of``.

    Balance at ``t`` = opening balance + credits - debits booked in
    ``[opening_at, t)``.
    """
    end, start = utc(as_of), utc(opening_at)
    earlier_at = end - dt.timedelta(days=lookback_days)
    ts = F.col("booked_at")
    signed = F.when(F.col("direction") == F.lit("CR"), F.col("amount")).when(
        F.col("direction") == F.lit("DR"), -F.col("amount")).otherwise(F.lit(0))
    moves = postings(core_feed.filter((ts >= ts_lit(start)) & (ts < ts_lit(end)))).groupBy("customer_id").agg(
        F.sum(F.when(ts < ts_lit(earlier_at), signed).otherwise(F.lit(0))).alias("to_earlier"),
        F.sum(signed).alias("to_now"),
    )
    people = holders.filter(F.col("opening_balance").isNotNull()).select("customer_id", "opening_balance").dropDuplicates(["customer_id"])
    joined = people.join(moves, "customer_id", "left")
    earlier = (F.col("opening_balance") + F.coalesce("to_earlier", F.lit(0))).cast("decimal(28,2)")
    current = (F.col("opening_balance") + F.coalesce("to_now", F.lit(0))).cast("decimal(28,2)")
    return joined.select("customer_id", earlier.alias("earlier_balance"), current.alias("current_balance")).filter(
        (F.col("earlier_balance") > 0)
        & (F.col("current_balance") < F.lit(ratio).cast("decimal(10,4)") * F.col("earlier_balance"))
    )


def ews_missed_emi(schedule: DataFrame, core_feed: DataFrame, as_of: dt.datetime,
                   early_days: int = 5, grace_days: int = 3) -> DataFrame:
    """Instalments due (plus grace) before ``as_of``'s date with no loan payment booked
    between ``early_days`` before and ``grace_days`` after the due date.

    A range anti join on ``loan_id``: an equi-join key plus a date condition.
    """
    today = utc(as_of).date()
    due = schedule.dropDuplicates(["loan_id", "instalment_no"]).filter(
        F.date_add("due_date", grace_days) < F.lit(today)
    )
    paid = core_feed.filter(
        (F.col("txn_code") == F.lit("EMI")) & (F.col("direction") == F.lit("DR")) & F.col("loan_id").isNotNull()
    ).select(F.col("loan_id").alias("p_loan"), F.to_date("booked_at").alias("paid_on")).distinct()
    cond = (
        (due.loan_id == paid.p_loan)
        & (paid.paid_on >= F.date_sub(due.due_date, early_days))
        & (paid.paid_on <= F.date_add(due.due_date, grace_days))
    )
    return due.join(paid, cond, "left_anti").select(
        F.col("loan_id").cast("bigint"), F.col("instalment_no").cast("int"), F.col("customer_id").cast("bigint"),
        "due_date",
    )


def withdrawal_input(card_feed: DataFrame) -> DataFrame:
    """Approved ATM withdrawals, each once."""
    return atm_withdrawals(card_feed, approved_only=True).select(
        "auth_id", "customer_id", "event_ts", "amount", F.unix_micros("event_ts").alias("_t")
    )


def withdrawal_scored(rows: DataFrame, factor: float = 3.0, history: int = 10, minimum: int = 5) -> DataFrame:
    """Every withdrawal with ``prior_mean`` of up to ``history`` previous ones and ``fires``.

    The frame is a count of rows, not a time span, so it runs per customer;
    a customer's ATM withdrawals are bounded by what one card can do.
    """
    frame = Window.partitionBy("customer_id").orderBy("event_ts", "auth_id").rowsBetween(-history, -1)
    scored = rows.withColumn("prior_n", F.count(F.lit(1)).over(frame)).withColumn(
        "prior_mean", F.avg(F.col("amount").cast("double")).over(frame)
    )
    return scored.withColumn(
        "fires",
        (F.col("prior_n") >= minimum) & (F.col("amount").cast("double") > F.lit(factor) * F.col("prior_mean")),
    ).select("auth_id", "customer_id", "event_ts", "_t", "amount", "prior_mean", "fires")


def ews_abnormal_withdrawal(card_feed: DataFrame, factor: float = 3.0, history: int = 10, minimum: int = 5) -> DataFrame:
    """Approved ATM withdrawals above ``factor`` times the mean of the customer's
    previous (up to ``history``) withdrawals, given at least ``minimum`` of them."""
    return withdrawal_scored(withdrawal_input(card_feed), factor, history, minimum).filter("fires").select(
        "auth_id", "customer_id", "event_ts", "amount", "prior_mean"
    )


def ews_alerts(salary_stop: DataFrame, balance_decay: DataFrame, missed_emi: DataFrame,
               abnormal_withdrawal: DataFrame) -> DataFrame:
    """One alert per customer with the sorted names of the signals that fired."""
    signals = (
        salary_stop.select("customer_id", F.lit("SALARY_STOP").alias("signal"))
        .unionByName(balance_decay.select("customer_id", F.lit("BALANCE_DECAY").alias("signal")))
        .unionByName(missed_emi.select("customer_id", F.lit("MISSED_EMI").alias("signal")))
        .unionByName(abnormal_withdrawal.select("customer_id", F.lit("ABNORMAL_WITHDRAWAL").alias("signal")))
    )
    return (
        signals.distinct().groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("signal")).alias("signals"))
        .withColumn("signal_count", F.size("signals").cast("int"))
    )
