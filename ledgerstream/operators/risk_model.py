"""A learned card-fraud risk score from chargeback (dispute) labels.

Features are built per authorisation with JVM-side window functions over the
customer's own earlier and same-time authorisations -- no label of a scored
row is used -- and a class-weighted logistic regression (Spark ML, trained
distributed) turns them into a score in [0, 1].  Training uses labelled rows
before the cut-off; every row at or after it is scored.  With fixed
parameters and inputs the fit is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions.timebuckets import BUCKET_COL, bucketed, owners
from ledgerstream.functions.timeutil import ts_lit
from ledgerstream.operators.feeds import APPROVED, cards

MICROS = 1_000_000
DAY_US = 86_400 * MICROS

FEATURES = [
    "log_amount", "is_atm", "is_ecom", "is_foreign", "is_eur", "declined", "night",
    "recent_10m", "recent_1h", "countries_1h", "atm_1h",
]


def _flag(cond: F.Column) -> F.Column:
    return F.coalesce(cond, F.lit(False)).cast("double")


def authorization_features(card_feed: DataFrame, holders: DataFrame) -> DataFrame:
    """One row per authorisation with numeric risk features (and ``is_disputed``)."""
    rows = cards(card_feed).select(
        "auth_id", "customer_id", "event_ts", "amount", "terminal_type", "terminal_country", "currency",
        "response_code", "is_disputed", F.unix_micros("event_ts").alias("_t"),
    )
    hour_us = 3600 * MICROS
    parts = bucketed(rows, "_t", hour_us, 0, DAY_US)
    by_time = Window.partitionBy("customer_id", BUCKET_COL).orderBy("_t")
    last_hour = by_time.rangeBetween(-hour_us, 0)
    windowed = owners(
        parts.withColumn("recent_10m", (F.count(F.lit(1)).over(by_time.rangeBetween(-600 * MICROS, 0)) - 1).cast("double"))
        .withColumn("recent_1h", (F.count(F.lit(1)).over(last_hour) - 1).cast("double"))
        .withColumn("countries_1h", F.size(F.collect_set("terminal_country").over(last_hour)).cast("double"))
        .withColumn("atm_1h", F.count_if(F.col("terminal_type") == F.lit("ATM")).over(last_hour).cast("double"))
    )
    home = holders.select("customer_id", "home_country").dropDuplicates(["customer_id"])
    joined = windowed.join(home, "customer_id", "left")
    return joined.select(
        "auth_id", "customer_id", "event_ts", "is_disputed",
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        _flag(F.col("terminal_type") == F.lit("ATM")).alias("is_atm"),
        _flag(F.col("terminal_type") == F.lit("ECOM")).alias("is_ecom"),
        _flag(F.col("terminal_country") != F.col("home_country")).alias("is_foreign"),
        _flag(F.upper(F.col("currency")) == F.lit("EUR")).alias("is_eur"),
        _flag(F.col("response_code") != F.lit(APPROVED)).alias("declined"),
        _flag(F.hour("event_ts") < 6).alias("night"),
        "recent_10m", "recent_1h", "countries_1h", "atm_1h",
    )


def fraud_risk_model(card_feed: DataFrame, holders: DataFrame, cutoff: dt.datetime,
                     reg: float = 0.01, iterations: int = 30) -> DataFrame:
    """Train on labelled rows before ``cutoff`` and score every row at or after it.

    Raises ValueError where the labels hold disputed or undisputed rows only.
    """
    # training passes over the labelled rows once per iteration and scoring reads
    # the rest: compute the window features once, into the checkpoint folder
    from ledgerstream.session import work_dir

    work_dir(card_feed.sparkSession)
    features = authorization_features(card_feed, holders).checkpoint(eager=True)
    train = features.filter((F.col("event_ts") < ts_lit(cutoff)) & F.col("is_disputed").isNotNull()).withColumn(
        "label", F.col("is_disputed").cast("double")
    )
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    total, positives = int(counts.n), int(counts.pos or 0)
    if positives in (0, total):
        raise ValueError(f"{positives} of the {total} labelled rows before {cutoff} are disputed: a score needs both kinds")
    # balance the classes: each class carries half the total weight
    w_pos, w_neg = total / (2.0 * positives), total / (2.0 * (total - positives))
    weighted = train.withColumn("weight", F.when(F.col("label") == 1.0, w_pos).otherwise(w_neg))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=reg, elasticNetParam=0.0, maxIter=iterations, tol=1e-6),
    ])
    model = pipeline.fit(weighted)
    scored = model.transform(features).withColumn("fraud_score", vector_to_array("probability")[1])
    return scored.filter(F.col("event_ts") >= ts_lit(cutoff)).select(
        "auth_id", "customer_id", "event_ts", F.col("fraud_score").cast("double")
    )
