"""Plain-text logs whose lines may have the form ``key:value``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_line_split(log: DataFrame, sep: str = ":") -> DataFrame:
    """Split each line at the first ``sep`` into ``line_key`` and ``line_value``.

    Nothing is trimmed; later separators stay in the value.  A line without
    ``sep`` has a NULL key and the whole line as value.
    """
    text = F.col("value").cast("string")
    at = F.instr(text, sep)
    has_sep = at > 0
    return log.select(
        "partition", "offset",
        F.when(has_sep, F.substr(text, F.lit(1), at - 1)).alias("line_key"),
        F.when(has_sep, F.substr(text, at + F.lit(len(sep)))).otherwise(text).alias("line_value"),
    )


def keyed_line_format(log: DataFrame, sep: str = ":") -> DataFrame:
    """``key:value`` text per record, an absent key or value written as empty text."""
    return log.select(
        "partition", "offset",
        F.concat(
            F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(sep),
            F.coalesce(F.col("value").cast("string"), F.lit("")),
        ).alias("line"),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files (one line per record)."""
    lines.select("line").write.mode("overwrite").option("lineSep", "\n").text(path)
