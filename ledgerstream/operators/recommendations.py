"""Merchants to suggest to a customer, judged by where customers of the same shops also buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.operators.feeds import merchant_sales
from ledgerstream.session import checkpointed

SCORE = "decimal(18,6)"


def merchant_neighbours(visits: DataFrame, neighbours: int = 20) -> DataFrame:
    """``merchant_id, neighbour, similarity``: the merchants that share most customers with each one, as the cosine of their customer sets.

    ``visits`` has each customer and merchant once.  Shared customers are counted in one direction per pair and before the
    shuffle; the work grows with the shops per customer, not with how often anyone buys.
    """
    customers = visits.groupBy("merchant_id").agg(F.count("*").alias("customers"))
    shared = visits.alias("a").join(visits.alias("b"), F.expr("a.customer_id = b.customer_id AND a.merchant_id < b.merchant_id")).groupBy(
        F.col("a.merchant_id").alias("one"), F.col("b.merchant_id").alias("other")).agg(F.count("*").alias("shared"))
    # a row per merchant; the pairs are far more, so they are not shuffled again for it
    sizes = [F.broadcast(customers.select(F.col("merchant_id").alias(side), F.col("customers").alias(f"{side}_size"))) for side in ("one", "other")]
    similarity = F.round(F.col("shared") / F.sqrt(F.col("one_size") * F.col("other_size")), 6).cast(SCORE)
    pairs = shared.join(sizes[0], "one").join(sizes[1], "other").select("one", "other", similarity.alias("similarity")).where("similarity > 0")
    both = pairs.select(F.explode(F.array(F.struct(F.col("one").alias("merchant_id"), F.col("other").alias("neighbour")),
                                          F.struct(F.col("other").alias("merchant_id"), F.col("one").alias("neighbour")))).alias("pair"), "similarity")
    closest = Window.partitionBy("merchant_id").orderBy(F.desc("similarity"), "neighbour")
    return both.select("pair.*", "similarity").withColumn("_rank", F.row_number().over(closest)).where(F.col("_rank") <= neighbours).drop("_rank")


def merchant_recommendations(card_feed: DataFrame, count: int = 5, neighbours: int = 20) -> DataFrame:
    """Up to ``count`` merchants where a customer has not bought yet, by their summed similarity to the customer's merchants."""
    bought = checkpointed(merchant_sales(card_feed).select("customer_id", "merchant_id").distinct())
    # numbers in the order of the ids, so ties are the same; pairs of them are half as large in a shuffle
    names = checkpointed(bought.select("merchant_id").distinct().orderBy("merchant_id").select(
        F.col("merchant_id").alias("name"), F.monotonically_increasing_id().alias("merchant_id")))
    visits = checkpointed(bought.withColumnRenamed("merchant_id", "name").join(names, "name").select("customer_id", "merchant_id"))
    similar = merchant_neighbours(visits, neighbours).groupBy("merchant_id").agg(
        F.collect_list(F.struct(F.col("neighbour").alias("merchant_id"), "similarity", F.lit(False).alias("known"))).alias("similar"))
    own = F.array(F.struct("merchant_id", F.lit(0).cast(SCORE).alias("similarity"), F.lit(True).alias("known")))
    # a visit travels to its customer with the list of its merchant and is unfolded there
    at_customer = visits.join(similar, "merchant_id", "left").repartition("customer_id")
    candidates = at_customer.select("customer_id", F.explode(F.concat(own, F.coalesce("similar", F.array()))).alias("candidate"))
    scored = candidates.groupBy("customer_id", "candidate.merchant_id").agg(
        F.sum("candidate.similarity").cast(SCORE).alias("score"), F.max("candidate.known").alias("known")).where("NOT known")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "merchant_id")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return top.join(names, "merchant_id").select("customer_id", F.col("name").alias("merchant_id"), "rank", "score")
