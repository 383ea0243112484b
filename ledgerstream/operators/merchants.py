"""Small-business banking: merchant sales monitoring from card and app payments.

Merchant sales are approved POS and ECOM card authorisations with a merchant,
each once; currency is ignored.  Per-merchant daily series are built from a
(merchant, day) aggregate, which is tiny next to the feed, so the trailing
windows over it never hold raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions.timeutil import ts_lit, utc
from ledgerstream.operators.feeds import action_code, app_events, merchant_sales


def merchant_hourly_sales(card_feed: DataFrame) -> DataFrame:
    """Sales and count per merchant and UTC hour with at least one sale."""
    return (
        merchant_sales(card_feed)
        .groupBy("merchant_id", F.date_trunc("hour", F.col("event_ts")).alias("hour_start"))
        .agg(F.sum("amount").cast("decimal(28,2)").alias("sales"), F.count(F.lit(1)).alias("txn_count"))
    )


def daily_series(card_feed: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Dense per-merchant daily sales between its first day with sales and ``last_day``.

    Days without sales count 0.  Columns: ``merchant_id, day, txn_count, sales, day_no``
    where ``day_no`` counts the merchant's days from 0.
    """
    after = F.lit(last_day + dt.timedelta(days=1)).cast("timestamp")
    within = (F.col("event_ts") >= F.lit(first_day).cast("timestamp")) & (F.col("event_ts") < after)
    sales = merchant_sales(card_feed.filter(within)).withColumn("day", F.to_date("event_ts"))
    per_day = sales.groupBy("merchant_id", "day").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("sales")
    )
    calendar = per_day.groupBy("merchant_id").agg(F.min("day").alias("first")).select(
        "merchant_id", F.explode(F.sequence(F.col("first"), F.lit(last_day))).alias("day")
    )
    dense = calendar.join(per_day, ["merchant_id", "day"], "left").select(
        "merchant_id", "day",
        F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce(F.col("sales"), F.lit(0)).cast("decimal(28,2)").alias("sales"),
    )
    return dense.withColumn(
        "day_no", F.row_number().over(Window.partitionBy("merchant_id").orderBy("day")) - 1
    )


def _trailing(days: int) -> Window:
    return Window.partitionBy("merchant_id").orderBy("day").rowsBetween(-days, -1)


def merchant_txn_drop(
    card_feed: DataFrame, first_day: dt.date, last_day: dt.date, ratio: float = 0.5, history: int = 7
) -> DataFrame:
    """Merchant days whose count fell below ``ratio`` of the trailing ``history``-day mean."""
    series = daily_series(card_feed, first_day, last_day)
    scored = series.withColumn("trailing_mean", F.avg(F.col("txn_count").cast("double")).over(_trailing(history)))
    return scored.filter(
        (F.col("day_no") >= history) & (F.col("trailing_mean") > 0)
        & (F.col("txn_count") < F.lit(ratio) * F.col("trailing_mean"))
    ).select("merchant_id", "day", "txn_count", "trailing_mean")


def merchant_cashflow_anomaly(
    card_feed: DataFrame, first_day: dt.date, last_day: dt.date, z: float = 3.0, history: int = 7
) -> DataFrame:
    """Merchant days whose sales lie more than ``z`` sample deviations from the trailing mean."""
    series = daily_series(card_feed, first_day, last_day)
    amount = F.col("sales").cast("double")
    scored = series.withColumn("trailing_mean", F.avg(amount).over(_trailing(history))).withColumn(
        "trailing_std", F.stddev_samp(amount).over(_trailing(history))
    )
    return scored.filter(
        (F.col("day_no") >= history) & (F.col("trailing_std") > 0)
        & (F.abs(amount - F.col("trailing_mean")) > F.lit(z) * F.col("trailing_std"))
    ).select("merchant_id", "day", "sales", "trailing_mean", "trailing_std")


def merchant_health(card_feed: DataFrame, as_of: dt.datetime, ratio: float = 0.75) -> DataFrame:
    """Week-over-week sales: churn risk when they fell, a working-capital offer when they held."""
    end = utc(as_of)
    mid, start = end - dt.timedelta(days=7), end - dt.timedelta(days=14)
    ts = F.col("event_ts")
    recent = merchant_sales(card_feed.filter((ts >= ts_lit(start)) & (ts < ts_lit(end))))
    weeks = recent.groupBy("merchant_id").agg(
        F.sum(F.when(ts >= ts_lit(mid), F.col("amount")).otherwise(F.lit(0))).cast("decimal(28,2)").alias("last_week_sales"),
        F.sum(F.when(ts < ts_lit(mid), F.col("amount")).otherwise(F.lit(0))).cast("decimal(28,2)").alias("prev_week_sales"),
    )
    last, prev = F.col("last_week_sales"), F.col("prev_week_sales")
    status = (
        F.when((prev > 0) & (last < F.lit(ratio).cast("decimal(10,4)") * prev), F.lit("CHURN_RISK"))
        .when((prev > 0) & (last >= prev), F.lit("WORKING_CAPITAL_OFFER"))
        .otherwise(F.lit("WATCH"))
    )
    return weeks.select("merchant_id", "last_week_sales", "prev_week_sales", status.alias("status"))


def merchant_channel_sales(card_feed: DataFrame, app_feed: DataFrame) -> DataFrame:
    """Daily card and app-QR takings per merchant, in one aggregation over both channels."""
    card = merchant_sales(card_feed).select(
        "merchant_id", F.to_date("event_ts").alias("day"),
        F.col("amount").alias("card_amount"), F.lit(1).alias("card_n"),
        F.lit(None).cast("decimal(18,2)").alias("qr_amount"), F.lit(0).alias("qr_n"),
    )
    qr = app_events(
        app_feed.filter(
            (action_code("action") == F.lit("QR_PAY")) & F.col("merchant_id").isNotNull() & F.col("amount").isNotNull()
        )
    ).select(
        "merchant_id", F.to_date("event_ts").alias("day"),
        F.lit(None).cast("decimal(18,2)").alias("card_amount"), F.lit(0).alias("card_n"),
        F.col("amount").alias("qr_amount"), F.lit(1).alias("qr_n"),
    )
    return card.unionByName(qr).groupBy("merchant_id", "day").agg(
        F.coalesce(F.sum("card_amount"), F.lit(0)).cast("decimal(28,2)").alias("card_sales"),
        F.sum("card_n").cast("bigint").alias("card_txns"),
        F.coalesce(F.sum("qr_amount"), F.lit(0)).cast("decimal(28,2)").alias("qr_sales"),
        F.sum("qr_n").cast("bigint").alias("qr_txns"),
    )


def approx_active_merchants(card_feed: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct merchants with sales per UTC day.

    By default the count is exact through a two-level aggregation: (day,
    merchant) pairs are combined on the map side, so the shuffle carries at
    most one row per pair and task, and a hot merchant costs one row.  With
    ``rsd`` a HyperLogLog++ sketch per day is used instead, whose error is
    ``rsd`` per standard deviation.
    """
    sales = merchant_sales(card_feed).select(F.to_date("event_ts").alias("day"), "merchant_id")
    if rsd is not None:
        return sales.groupBy("day").agg(
            F.approx_count_distinct("merchant_id", rsd).cast("double").alias("active_merchants_est")
        )
    pairs = sales.groupBy("day", "merchant_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("active_merchants_est"))


def merchant_amount_quantiles(card_feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact sale count and approximate p50, p95, p99 amount per merchant.

    ``percentile_approx`` keeps a mergeable sketch per merchant and task, so a
    hot merchant is summarised on the map side; rank error is at most
    ``count / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    return merchant_sales(card_feed).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"), q.alias("q")
    ).select(
        "merchant_id", "txn_count",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p95"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def approx_top_merchants(card_feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy hitters: merchants holding at least ``share`` of all card sales.

    Counts are exact (partial counts per task, then one row per merchant), so
    every merchant at or above the share is reported and none below it.  The
    total is a scalar subquery, not a join.
    """
    sales = merchant_sales(card_feed)
    counts = sales.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = sales.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_count") >= F.lit(share) * total)


def ingest_delay_quantiles(card_feed: DataFrame, core_feed: DataFrame, app_feed: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Arrival delay per feed: record count, approximate p50 and p99, exact maximum (seconds)."""
    from ledgerstream.operators.feeds import cards, postings

    def delay(later: str, earlier: str) -> F.Column:
        return ((F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1e6)).alias("delay_s")

    delays = (
        cards(card_feed).select(F.lit("CARD").alias("source"), delay("received_at", "event_ts"))
        .unionByName(app_events(app_feed).select(F.lit("APP").alias("source"), delay("received_at", "event_ts")))
        .unionByName(postings(core_feed).select(F.lit("CORE").alias("source"), delay("posted_at", "booked_at")))
    )
    q = F.percentile_approx("delay_s", [0.5, 0.99], accuracy)
    return delays.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"), q.alias("q"), F.max("delay_s").alias("max_delay_s")
    ).select(
        "source", "records", F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p99_delay_s"), "max_delay_s"
    )


def merchant_gmv_forecast(
    card_feed: DataFrame, first_day: dt.date, last_day: dt.date, horizon: int = 7, weeks: int = 4
) -> DataFrame:
    """Next ``horizon`` days of card sales per merchant: the mean of the same weekday
    over the last ``weeks`` weeks, scaled by the recent trend.

    The trend is the last 14 days' sales over the 14 days before them, so that a
    merchant that has stopped selling forecasts 0; without earlier sales it is 1.
    Rows: ``merchant_id, forecast_date, forecast_sales, weekday_mean, trend``.
    """
    series = daily_series(card_feed, first_day, last_day)
    lookback_start = last_day - dt.timedelta(days=7 * weeks - 1)
    recent = series.filter(F.col("day") >= F.lit(lookback_start))
    by_weekday = recent.groupBy("merchant_id", F.dayofweek("day").alias("dow")).agg(
        (F.sum(F.col("sales").cast("double")) / F.lit(float(weeks))).alias("weekday_mean")
    )
    cut = last_day - dt.timedelta(days=13)
    prior_cut = last_day - dt.timedelta(days=27)
    trend = series.groupBy("merchant_id").agg(
        F.sum(F.when(F.col("day") >= F.lit(cut), F.col("sales").cast("double")).otherwise(0.0)).alias("recent"),
        F.sum(F.when((F.col("day") >= F.lit(prior_cut)) & (F.col("day") < F.lit(cut)),
                     F.col("sales").cast("double")).otherwise(0.0)).alias("prior"),
    ).select(
        "merchant_id",
        F.when(F.col("prior") > 0, F.col("recent") / F.col("prior"))
        .otherwise(F.lit(1.0)).alias("trend"),
    )
    days = trend.select(
        "merchant_id",
        F.explode(F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), horizon))).alias("forecast_date"),
        "trend",
    ).withColumn("dow", F.dayofweek("forecast_date"))
    joined = days.join(by_weekday, ["merchant_id", "dow"], "left")
    mean = F.coalesce(F.col("weekday_mean"), F.lit(0.0))
    return joined.select(
        "merchant_id", "forecast_date",
        F.round(mean * F.col("trend"), 2).cast("decimal(28,2)").alias("forecast_sales"),
        F.round(mean, 2).alias("weekday_mean"), "trend",
    )
