"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node, from edges with columns ``a`` and ``b`` of one type.

    Alternates two steps until nothing changes: each node links its larger neighbours to its smallest
    neighbour, then its smaller ones.  Chains shorten by about half in each round.  Returns ``node``
    and ``component`` for every node but the smallest of each component.  Edges with a null end and
    loops count for nothing.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where(
        "a is not null and b is not null and a <> b").distinct()
    links, before = checkpointed(links), None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        links = both.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        smallest = links.groupBy("node").agg(F.min("to").alias("least"))
        joined = links.join(smallest, "node")
        links = checkpointed(joined.select("node", F.col("least").alias("to")).unionByName(
            joined.where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))).distinct())
    return links.select("node", F.col("to").alias("component"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
