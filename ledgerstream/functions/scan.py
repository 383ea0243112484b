"""Running maxima over long ordered sequences, without one task per key.

A window ``partitionBy(key).orderBy(pos)`` puts a whole key into one task; a
log partition can hold a third of all records, so the running maximum is built
as a two-level prefix scan instead.  Rows are cut into chunks of consecutive
positions, each chunk is scanned locally, and the carry into every chunk comes
from a table with one row per chunk, which is ``chunk`` times smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame,
    keys: list[str],
    position: str,
    value: str,
    inclusive_as: str,
    exclusive_as: str | None = None,
    chunk: int = 1024,
) -> DataFrame:
    """Add the running maximum of ``value`` per ``keys`` in ``position`` order.

    ``inclusive_as`` covers rows up to and including each row; ``exclusive_as``
    (optional) covers only earlier rows.  NULL values are ignored; the result
    is NULL until a value has been seen.  ``position`` must be unique per key.
    """
    chunk_col = "_scan_chunk"
    chunked = df.withColumn(chunk_col, F.floor(F.col(position) / F.lit(chunk)))
    within = Window.partitionBy(*keys, chunk_col).orderBy(position)
    local = chunked.withColumn(
        "_scan_incl", F.max(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    if exclusive_as:
        local = local.withColumn(
            "_scan_excl", F.max(value).over(within.rowsBetween(Window.unboundedPreceding, -1))
        )
    # the scanned rows are already partitioned by (keys, chunk): no new exchange
    per_chunk = local.groupBy(*keys, chunk_col).agg(F.max("_scan_incl").alias("_scan_chunk_max"))
    carry = per_chunk.withColumn(
        "_scan_carry",
        F.max("_scan_chunk_max").over(
            Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*keys, chunk_col, "_scan_carry")
    joined = local.join(carry, [*keys, chunk_col], "left")
    out = joined.withColumn(inclusive_as, F.greatest("_scan_incl", "_scan_carry"))
    drop = ["_scan_incl", "_scan_carry", chunk_col]
    if exclusive_as:
        out = out.withColumn(exclusive_as, F.greatest("_scan_excl", "_scan_carry"))
        drop.append("_scan_excl")
    return out.drop(*drop)
