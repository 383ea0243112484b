"""Retail-banking jobs over the channel feeds and reference tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.operators import accounts, aml, cases, credit, customer, ews, features, feeds, fraud, merchants, recommendations, terminals
from ledgerstream.session import checkpointed, new_run_dir, small_tasks, use_utc
from ledgerstream.sources.tables import read_table

# Standard parameters of the scheduled runs.
RUN_AS_OF = dt.datetime(2026, 3, 1, 0, 0, 0)
FEED_START = dt.datetime(2025, 12, 1, 0, 0, 0)
SERIES_FIRST_DAY = dt.date(2025, 12, 1)
SERIES_LAST_DAY = dt.date(2026, 2, 28)
INFLOW_MONTHS = [dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)]


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def unified_events(spark: SparkSession, base: str) -> DataFrame:
    """Card, core-banking and app events as one channel-tagged table, each once."""
    return feeds.channel_union(_read(spark, base, "card_feed"), _read(spark, base, "core_feed"),
                               _read(spark, base, "app_feed"))


# Merchant monitoring

def hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Card sales and count per merchant and hour."""
    return merchants.merchant_hourly_sales(_read(spark, base, "card_feed"))


def txn_drops(spark: SparkSession, base: str) -> DataFrame:
    """Merchant days whose count fell below half of the trailing seven-day mean."""
    return merchants.merchant_txn_drop(_read(spark, base, "card_feed"), SERIES_FIRST_DAY, SERIES_LAST_DAY)


def cashflow_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Merchant days whose sales lie over three deviations from the trailing mean."""
    return merchants.merchant_cashflow_anomaly(_read(spark, base, "card_feed"), SERIES_FIRST_DAY, SERIES_LAST_DAY)


def health(spark: SparkSession, base: str) -> DataFrame:
    """Week-over-week merchant health: churn risk, working-capital offer or watch."""
    return merchants.merchant_health(_read(spark, base, "card_feed"), RUN_AS_OF)


def channel_sales(spark: SparkSession, base: str) -> DataFrame:
    """Daily card and app-QR takings per merchant."""
    return merchants.merchant_channel_sales(_read(spark, base, "card_feed"), _read(spark, base, "app_feed"))


def active_merchants_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Distinct merchants with sales per day."""
    return merchants.approx_active_merchants(_read(spark, base, "card_feed"))


def amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 95th and 99th percentile sale amount per merchant."""
    return merchants.merchant_amount_quantiles(_read(spark, base, "card_feed"))


def heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Merchants holding at least one percent of all card sales."""
    return merchants.approx_top_merchants(_read(spark, base, "card_feed"))


def delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Arrival delay per feed: median, 99th percentile and maximum seconds."""
    return merchants.ingest_delay_quantiles(_read(spark, base, "card_feed"), _read(spark, base, "core_feed"),
                                            _read(spark, base, "app_feed"))


def gmv_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next week's daily card sales per merchant."""
    return merchants.merchant_gmv_forecast(_read(spark, base, "card_feed"), SERIES_FIRST_DAY, SERIES_LAST_DAY)


def recommended_merchants(spark: SparkSession, base: str) -> DataFrame:
    """Five merchants new to each customer, from where customers of the same shops also buy."""
    return recommendations.merchant_recommendations(_read(spark, base, "card_feed"))


# Fraud

def velocity_alerts(spark: SparkSession, base: str) -> DataFrame:
    """ATM withdrawals completing three in two countries within sixty seconds."""
    return fraud.fraud_velocity(_read(spark, base, "card_feed"))


def authorizations(spark: SparkSession, base: str) -> DataFrame:
    """Risk score and decision for every card authorisation."""
    return fraud.card_authorization(_read(spark, base, "card_feed"), _read(spark, base, "account_holders"))


# Anti-money laundering

def structuring(spark: SparkSession, base: str) -> DataFrame:
    """Cash deposits under the limit that together reach it within 72 hours."""
    return aml.aml_structuring(_read(spark, base, "core_feed"))


def rapid_movement(spark: SparkSession, base: str) -> DataFrame:
    """Transfers in mostly sent on or withdrawn within a day."""
    return aml.aml_rapid_movement(_read(spark, base, "core_feed"))


def mule_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Customer-weeks with many senders and most money passed on."""
    return aml.aml_mule_accounts(_read(spark, base, "core_feed"))


def aml_alerts(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Alerts from the three rules, appended to the alert table at ``table`` (or a new one) unless it has them."""
    core = _read(spark, base, "core_feed")
    alerts = aml.aml_alerts(aml.aml_structuring(core), aml.aml_rapid_movement(core), aml.aml_mule_accounts(core))
    path = table or f"{new_run_dir(spark, 'aml_alerts')}/alerts"
    from ledgerstream.streaming.store import append_new

    append_new(alerts, path, ["alert_id"])
    return spark.read.parquet(path)


def rings(spark: SparkSession, base: str) -> DataFrame:
    """Customers in groups of three or more linked by sizeable transfers."""
    return aml.transfer_rings(_read(spark, base, "core_feed"))


def traced_funds(spark: SparkSession, base: str) -> DataFrame:
    """Customers reached within three transfer hops from flagged mule accounts."""
    core = _read(spark, base, "core_feed")
    return aml.funds_trace(core, aml.aml_mule_accounts(core))


def traced_amounts(spark: SparkSession, base: str) -> DataFrame:
    """The earliest path from each flagged mule account to everyone its money reached, with the amount."""
    core = _read(spark, base, "core_feed")
    return cases.funds_trace_amounts(core, aml.aml_mule_accounts(core))


def case_files(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """One case per alerted customer, filed in the case table at ``table`` (or a new one) and read back."""
    core = _read(spark, base, "core_feed")
    mules = checkpointed(aml.aml_mule_accounts(core))
    alerts = aml.aml_alerts(aml.aml_structuring(core), aml.aml_rapid_movement(core), mules)
    path = table or f"{new_run_dir(spark, 'case_files')}/cases"
    cases.file_cases(cases.str_case_files(alerts, cases.alert_evidence(core, mules), aml.transfer_rings(core), aml.funds_trace(core, mules),
                                          _read(spark, base, "account_holders")), path)
    return cases.filed_cases(spark, path)


# Credit and customers

def scores(spark: SparkSession, base: str) -> DataFrame:
    """Transaction-based credit score per account holder."""
    return credit.credit_score(_read(spark, base, "core_feed"), _read(spark, base, "card_feed"),
                               _read(spark, base, "account_holders"), RUN_AS_OF)


def limits(spark: SparkSession, base: str) -> DataFrame:
    """Credit limit, pre-approval and buy-now-pay-later flags per account holder."""
    return credit.credit_limit(scores(spark, base), _read(spark, base, "core_feed"), INFLOW_MONTHS)


def profiles(spark: SparkSession, base: str) -> DataFrame:
    """360 profile per account holder across card, core-banking and app activity."""
    return customer.customer_360(_read(spark, base, "account_holders"), _read(spark, base, "card_feed"),
                                 _read(spark, base, "core_feed"), _read(spark, base, "app_feed"))


def offers(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's best triggered offer."""
    return customer.next_best_offer(_read(spark, base, "offer_rules"), _read(spark, base, "card_feed"),
                                    _read(spark, base, "core_feed"), _read(spark, base, "app_feed"))


def engagement(spark: SparkSession, base: str) -> DataFrame:
    """Digital engagement score and tier per customer."""
    return customer.engagement_score(_read(spark, base, "app_feed"), _read(spark, base, "account_holders"))


# Early warning

def salary_stops(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose regular salary credits stopped for over 25 days."""
    return ews.ews_salary_stop(_read(spark, base, "core_feed"), RUN_AS_OF)


def balance_decays(spark: SparkSession, base: str) -> DataFrame:
    """Holders whose positive balance fell below 70% of its level two weeks earlier."""
    return ews.ews_balance_decay(_read(spark, base, "core_feed"), _read(spark, base, "account_holders"),
                                 RUN_AS_OF, FEED_START)


def missed_instalments(spark: SparkSession, base: str) -> DataFrame:
    """Loan instalments that fell due with no payment near the due date."""
    return ews.ews_missed_emi(_read(spark, base, "loan_schedule"), _read(spark, base, "core_feed"), RUN_AS_OF)


def abnormal_withdrawals(spark: SparkSession, base: str) -> DataFrame:
    """ATM withdrawals above three times the customer's recent mean."""
    return ews.ews_abnormal_withdrawal(_read(spark, base, "card_feed"))


def early_warnings(spark: SparkSession, base: str) -> DataFrame:
    """One alert per customer from the four signals, written to the alert table."""
    alerts = ews.ews_alerts(salary_stops(spark, base), balance_decays(spark, base),
                            missed_instalments(spark, base), abnormal_withdrawals(spark, base))
    path = f"{new_run_dir(spark, 'ews_alerts')}/alerts"
    alerts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Learned scores

MODEL_CUTOFF = dt.datetime(2026, 1, 15, 0, 0, 0)


def fraud_scores(spark: SparkSession, base: str) -> DataFrame:
    """Learned dispute-risk score for authorisations after the training cut-off."""
    from ledgerstream.operators.risk_model import fraud_risk_model

    return fraud_risk_model(_read(spark, base, "card_feed"), _read(spark, base, "account_holders"), MODEL_CUTOFF)


# Accounts and loans

def closing_balances(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's balance at the end of each day of the period."""
    return accounts.end_of_day_balances(_read(spark, base, "core_feed"), _read(spark, base, "account_holders"), SERIES_FIRST_DAY, SERIES_LAST_DAY)


def arrears(spark: SparkSession, base: str) -> DataFrame:
    """What each loan instalment has received, what is missing, and days past due."""
    return accounts.loan_arrears(_read(spark, base, "loan_schedule"), _read(spark, base, "core_feed"), RUN_AS_OF)


# Terminals

def card_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Reads of shop terminals that saw many different cards within five minutes."""
    return terminals.card_velocity_merchant(_read(spark, base, "terminal_reads"))


def copied_card_terminals(spark: SparkSession, base: str) -> DataFrame:
    """Terminals that several cards visited in the month before their first disputed charge."""
    return terminals.compromised_terminals(_read(spark, base, "terminal_reads"), _read(spark, base, "card_feed"))


# Features

def daily_features(spark: SparkSession, base: str) -> DataFrame:
    """What was known of every account holder at each day's end, written by day and read back."""
    rows = features.customer_features(_read(spark, base, "account_holders"), _read(spark, base, "card_feed"), _read(spark, base, "core_feed"),
                                      _read(spark, base, "app_feed"), SERIES_FIRST_DAY, SERIES_LAST_DAY)
    path = f"{new_run_dir(spark, 'customer_features')}/features"
    with small_tasks(spark):  # each record becomes two wide rows, summed in memory
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.parquet(path).select(rows.columns)
