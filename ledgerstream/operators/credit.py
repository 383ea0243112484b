"""Transaction-based credit scoring and dynamic credit limits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions.timeutil import ts_lit, utc
from ledgerstream.operators.feeds import APPROVED, ATM, cards, postings

# Score bands: (lowest score of the band, base credit limit).
LIMIT_BANDS = [(750, 15000.00), (650, 5000.00), (550, 1000.00)]


def credit_score(
    core_feed: DataFrame, card_feed: DataFrame, holders: DataFrame, as_of: dt.datetime, days: int = 90
) -> DataFrame:
    """Score per account holder from the last ``days`` days before ``as_of``.

    ``score = 600 + 50 * min(salary credits, 3) - 200 * cash share``, rounded
    half away from zero and clamped to [300, 900]; the cash share is cash
    withdrawals (core and approved ATM) over all debits (core debits and
    approved card spend), 0 without debits.
    """
    end = utc(as_of)
    start = end - dt.timedelta(days=days)
    core = postings(core_feed.filter((F.col("booked_at") >= ts_lit(start)) & (F.col("booked_at") < ts_lit(end))))
    card = cards(card_feed.filter(
        (F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end))
        & (F.col("response_code") == F.lit(APPROVED))
    ))
    zero = F.lit(0).cast("decimal(18,2)")
    core_parts = core.select(
        "customer_id",
        (F.col("txn_code") == F.lit("SALARY")).cast("int").alias("salary"),
        F.when(F.col("direction") == F.lit("DR"), F.col("amount")).otherwise(zero).alias("debit"),
        F.when(F.col("txn_code") == F.lit("CASH_WITHDRAWAL"), F.col("amount")).otherwise(zero).alias("cash"),
    )
    card_parts = card.select(
        "customer_id", F.lit(0).alias("salary"), F.col("amount").alias("debit"),
        F.when(F.col("terminal_type") == F.lit(ATM), F.col("amount")).otherwise(zero).alias("cash"),
    )
    totals = core_parts.unionByName(card_parts).groupBy("customer_id").agg(
        F.sum("salary").alias("salary_credits"), F.sum("debit").alias("debits"), F.sum("cash").alias("cash")
    )
    people = holders.select("customer_id").dropDuplicates(["customer_id"])
    joined = people.join(totals, "customer_id", "left")
    debits = F.coalesce(F.col("debits"), F.lit(0))
    share = F.when(debits != 0, F.col("cash").cast("double") / debits.cast("double")).otherwise(F.lit(0.0))
    salary = F.coalesce(F.col("salary_credits"), F.lit(0)).cast("bigint")
    raw = F.lit(600.0) + F.lit(50.0) * F.least(salary, F.lit(3)) - F.lit(200.0) * F.col("cash_share")
    return (
        joined.select("customer_id", salary.alias("salary_credits"), share.alias("cash_share"))
        .withColumn("score", F.least(F.lit(900), F.greatest(F.lit(300), F.round(raw, 0).cast("int"))))
    )


def credit_limit(scores: DataFrame, core_feed: DataFrame, months: list[dt.date], stable_cv: float = 0.25,
                 uplift: float = 1.2) -> DataFrame:
    """Limit from the score band, raised by ``uplift`` when monthly inflows are stable.

    ``months`` are the first days of the months whose credit inflows are
    compared; ``inflow_cv`` is their sample standard deviation over their
    mean (NULL when the mean is 0).
    """
    month = F.trunc(F.to_date("booked_at"), "month")
    credits = postings(core_feed.filter(F.col("direction") == F.lit("CR")))
    per_month = credits.filter(month.isin(months)).groupBy("customer_id").agg(*[
        F.sum(F.when(month == F.lit(m), F.col("amount"))).alias(f"m{i}") for i, m in enumerate(months)
    ])
    joined = scores.join(per_month, "customer_id", "left")
    values = [F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("double") for i in range(len(months))]
    mean = sum(values, F.lit(0.0)) / F.lit(float(len(months)))
    var = sum([(v - mean) * (v - mean) for v in values], F.lit(0.0)) / F.lit(float(len(months) - 1))
    cv = F.when(mean != 0, F.sqrt(var) / mean)
    base = F.lit(0.0)
    for floor, limit in reversed(LIMIT_BANDS):
        base = F.when(F.col("score") >= floor, F.lit(limit)).otherwise(base)
    limit = F.when(F.col("inflow_cv") < stable_cv, base * F.lit(uplift)).otherwise(base).cast("decimal(18,2)")
    return (
        joined.select("customer_id", "score", cv.alias("inflow_cv"))
        .withColumn("credit_limit", limit)
        .withColumn("preapproved", (F.col("credit_limit") > 0) & (F.col("score") >= 650))
        .withColumn("bnpl_eligible", F.col("credit_limit") > 0)
    )
