"""Running balances of customer accounts and arrears of their loans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions.timeutil import ts_lit, utc
from ledgerstream.operators.feeds import postings

MONEY = "decimal(28,2)"


def end_of_day_balances(core_feed: DataFrame, holders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Closing balance of every holder on each day from ``first`` to ``last``, days without postings included.

    ``opening_balance`` is the balance before ``first``.  Postings count on the day they are booked, also if
    they are posted later; those of other days or of customers without a holder count for nothing.  They are
    summed per day before the running total, so that a busy account costs no more than others.
    """
    day = F.to_date("booked_at")
    booked = core_feed.where((F.col("booked_at") >= ts_lit(first.isoformat())) & (F.col("booked_at") < ts_lit((last + dt.timedelta(days=1)).isoformat())))
    moves = postings(booked).groupBy("customer_id", day.alias("day")).agg(*[
        F.sum(F.when(F.col("direction") == code, F.col("amount"))).alias(name) for code, name in (("CR", "credits"), ("DR", "debits"))])
    days = holders.where("opening_balance is not null").select("customer_id", "opening_balance").distinct().withColumn(
        "day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    credits, debits = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("credits", "debits"))
    so_far = Window.partitionBy("customer_id").orderBy("day")
    return days.join(moves, ["customer_id", "day"], "left").select(
        "customer_id", "day", credits.alias("credits"), debits.alias("debits"),
        (F.col("opening_balance") + F.sum(credits - debits).over(so_far)).cast(MONEY).alias("balance"))


def loan_arrears(schedule: DataFrame, core_feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What each instalment due before ``as_of`` has received, what is missing, and how late it was settled.

    A loan's payments fill its instalments in order of their due dates, each in full before the next gets
    anything.  Both are placed on one line of money owed and money paid: an instalment is settled by the first
    payment that brings the total paid up to the total owed with it.
    """
    end = utc(as_of)
    paid = postings(core_feed.where(
        (F.col("txn_code") == "EMI") & (F.col("direction") == "DR") & F.col("loan_id").isNotNull() & (F.col("booked_at") < ts_lit(end)) & (F.col("amount") > 0)))
    by_time = Window.partitionBy("loan_id").orderBy("booked_at", "txn_ref").rowsBetween(Window.unboundedPreceding, 0)
    by_due = Window.partitionBy("loan_id").orderBy("due_date", "instalment_no").rowsBetween(Window.unboundedPreceding, 0)
    payments = paid.select("loan_id", "booked_at", F.sum("amount").over(by_time).cast(MONEY).alias("total"))
    owed = schedule.where("emi_amount > 0").dropDuplicates(["loan_id", "instalment_no"]).select(
        "loan_id", "instalment_no", "customer_id", "due_date", "emi_amount", F.sum("emi_amount").over(by_due).cast(MONEY).alias("total"))
    line = owed.unionByName(payments, allowMissingColumns=True)
    later = Window.partitionBy("loan_id").orderBy("total", F.col("booked_at").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    received = F.max(F.when(F.col("booked_at").isNotNull(), F.col("total"))).over(Window.partitionBy("loan_id"))
    placed = line.select("*", F.min("booked_at").over(later).alias("settled_at"), F.coalesce(received, F.lit(0)).alias("received"))
    paid = F.greatest(F.lit(0), F.least("emi_amount", F.col("received") - F.col("total") + F.col("emi_amount"))).cast("decimal(18,2)")
    late = F.datediff(F.coalesce(F.to_date("settled_at"), F.lit(end.date())), "due_date")
    return placed.where(F.col("instalment_no").isNotNull() & (F.col("due_date") < F.lit(end.date()))).select(
        "loan_id", "instalment_no", "customer_id", "due_date", F.col("emi_amount").cast("decimal(18,2)").alias("emi_amount"), paid.alias("paid"),
        (F.col("emi_amount") - paid).cast("decimal(18,2)").alias("arrears"), "settled_at", F.greatest(F.lit(0), late).alias("days_past_due"))
