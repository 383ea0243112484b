"""Spark-native payments and retail-banking analytics.

The library turns partitioned payment logs into 15-second merchant totals that
absorb late data, answers dashboard queries over those totals, rebuilds ledger
tables from change-data-capture feeds, and computes fraud, anti-money-laundering,
credit, engagement and early-warning signals.  Every operator is a function from
DataFrames to DataFrames; the streaming jobs reuse the same functions inside
``foreachBatch`` with an exactly-once commit protocol.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
